-- uses: broken_rules
SELECT line_id, transaction_date, reason
FROM broken_rules WHERE reason = 'transaction_older_than_5_years'
