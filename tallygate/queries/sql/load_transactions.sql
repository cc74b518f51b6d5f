-- uses: batch_outcomes
SELECT transaction_id, account_id, bsb, account_number, transaction_date, amount::DOUBLE AS amount,
       transaction_type, merchant_name, merchant_category, merchant_state, description,
       balance_after::DOUBLE AS balance_after, channel, status, loaded_at
FROM (
    FROM stored_transactions
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2024-02-01' AS loaded_at FROM batch_outcomes WHERE outcome = 'loaded'
)
