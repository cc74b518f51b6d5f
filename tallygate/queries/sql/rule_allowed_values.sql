-- uses: broken_rules
SELECT line_id, transaction_type, reason FROM broken_rules WHERE reason = 'invalid_transaction_type'
