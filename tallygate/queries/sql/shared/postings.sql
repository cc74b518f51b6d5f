-- The stored transactions in each account's order, with the net change so far.
SELECT *,
       if(transaction_type = 'CREDIT', amount, -amount) AS change,
       row_number() OVER in_time AS sequence_no,
       sum(if(transaction_type = 'CREDIT', amount, -amount)) OVER in_time AS net
FROM stored_transactions
WINDOW in_time AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
