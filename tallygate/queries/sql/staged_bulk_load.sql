-- uses: first_fitting
SELECT transaction_id, account_id, transaction_date, amount::DOUBLE AS amount, transaction_type,
       status, line_id IS NOT NULL AS is_new
FROM (
    FROM stored_transactions
    UNION ALL BY NAME
    FROM first_fitting ANTI JOIN stored_transactions USING (transaction_id)
)
