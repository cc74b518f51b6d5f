WITH payments AS (
    SELECT *, dense_rank() OVER (ORDER BY account_id, amount, transaction_type, merchant_name)
                  AS payment
    FROM stored_transactions
    WHERE status IS DISTINCT FROM 'DECLINED'
), starts AS (
    SELECT *, coalesce(
        transaction_date > lag(transaction_date) OVER in_time + INTERVAL 60 SECOND, true
    ) AS is_first
    FROM payments
    WINDOW in_time AS (PARTITION BY payment ORDER BY transaction_date, transaction_id)
), bursts AS (
    SELECT *, sum(is_first::INT) OVER (ORDER BY payment, transaction_date, transaction_id) AS burst
    FROM starts
)
SELECT transaction_id, account_id, amount::DOUBLE AS amount,
       max(transaction_id) FILTER (is_first) OVER (PARTITION BY burst) AS original_id,
       count(*) OVER (PARTITION BY burst) AS burst_size
FROM bursts
QUALIFY NOT is_first
