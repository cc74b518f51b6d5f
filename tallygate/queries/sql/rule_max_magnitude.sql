-- uses: broken_rules
SELECT line_id, amount, reason FROM broken_rules WHERE reason = 'amount_over_1000000_threshold'
