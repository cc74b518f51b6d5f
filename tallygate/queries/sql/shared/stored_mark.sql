-- The high-water mark of the stored transactions.
SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01') AS high_water
FROM stored_transactions
