SELECT nullif(COLUMNS(*)::VARCHAR, '')
FROM (
    SELECT * EXCLUDE (loaded_at)
             REPLACE (date_trunc('second', transaction_date) AS transaction_date)
    FROM stored_transactions
)
