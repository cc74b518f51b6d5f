-- uses: typed_transactions
-- The feed as one batch, run on 1 February 2024.
SELECT *,
       line_id > min(line_id) OVER (PARTITION BY transaction_id) AS is_repeat,
       usable AND NOT is_repeat
           AND transaction_date BETWEEN TIMESTAMP '2019-02-02' AND TIMESTAMP '2024-02-01' AS good
FROM typed_transactions
