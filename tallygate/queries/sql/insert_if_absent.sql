-- uses: first_fitting
SELECT line_id, transaction_id, account_id, transaction_date, amount::DOUBLE AS amount
FROM first_fitting ANTI JOIN stored_transactions USING (transaction_id)
