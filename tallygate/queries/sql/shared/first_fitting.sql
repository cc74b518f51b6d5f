-- uses: typed_transactions
-- Of the fitting feed rows with one id, the first.
FROM typed_transactions
WHERE fits
QUALIFY line_id = min(line_id) OVER (PARTITION BY transaction_id)
