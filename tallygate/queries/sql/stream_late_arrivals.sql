-- uses: daily_batches
SELECT line_id, account_id, batch_date, transaction_date,
       max(transaction_date) OVER (
           PARTITION BY account_id ORDER BY batch_date
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
       ) AS account_mark
FROM daily_batches
WHERE fits AND transaction_date <= run_time
QUALIFY transaction_date <= account_mark
