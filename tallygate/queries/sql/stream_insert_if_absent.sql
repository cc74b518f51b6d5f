-- uses: typed_transactions
SELECT transaction_id, line_id, transaction_date, amount::DOUBLE AS amount, status
FROM typed_transactions ANTI JOIN stored_transactions USING (transaction_id)
WHERE fits
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date, line_id) = 1
