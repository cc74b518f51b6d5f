-- uses: one_batch, stored_mark
SELECT line_id, transaction_id, account_id, transaction_date, amount::DOUBLE AS amount
FROM one_batch, stored_mark
WHERE good AND transaction_date > high_water
