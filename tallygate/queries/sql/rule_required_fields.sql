-- uses: broken_rules
SELECT line_id, transaction_id, reason FROM broken_rules WHERE reason = 'null_critical_field'
