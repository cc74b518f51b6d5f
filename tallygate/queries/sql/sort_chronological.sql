-- uses: typed_transactions
SELECT line_id, transaction_date,
       row_number() OVER (ORDER BY transaction_date NULLS LAST, line_id) AS position
FROM typed_transactions
