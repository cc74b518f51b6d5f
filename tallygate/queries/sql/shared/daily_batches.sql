-- uses: typed_transactions
-- The feed as one batch per delivery day, each run at six that morning.
SELECT *,
       batch_date + INTERVAL 6 HOUR AS run_time,
       usable AND line_id = min(line_id) OVER (PARTITION BY batch_date, transaction_id)
           AND transaction_date BETWEEN run_time - INTERVAL 1825 DAY AND run_time AS good
FROM typed_transactions
