-- uses: batch_outcomes
SELECT transaction_id, account_id, transaction_date, amount::DOUBLE AS amount, status,
       TIMESTAMP '2024-02-01' AS loaded_at
FROM batch_outcomes WHERE outcome = 'late'
