-- uses: batch_outcomes, batch_reasons
SELECT 'transactions' AS target, transaction_id AS record_key, account_number,
       amount::VARCHAR AS amount, description, status, NULL::VARCHAR AS failure_reasons
FROM batch_outcomes WHERE outcome = 'loaded'
UNION ALL
SELECT 'quarantine', line_id::VARCHAR, account_number, amount_text, description, status,
       failure_reasons
FROM batch_reasons WHERE NOT good
