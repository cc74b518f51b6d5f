-- uses: corrected_entries as transaction_feed, typed_transactions
SELECT t.transaction_id, line_id AS entry_id, t.account_id, t.transaction_date,
       t.amount::DOUBLE AS amount, t.transaction_type, t.status, fields_fixed::INT AS fields_fixed
FROM typed_transactions t JOIN transaction_feed USING (line_id)
WHERE usable AND t.transaction_date BETWEEN TIMESTAMP '2019-02-02' AND TIMESTAMP '2024-02-01'
  AND t.transaction_id NOT IN (SELECT transaction_id FROM stored_transactions)
QUALIFY line_id = min(line_id) OVER (PARTITION BY t.transaction_id)
