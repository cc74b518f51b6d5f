WITH days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM load_runs
), runs AS (
    SELECT run_date, count(*) AS attempts,
           if(bool_or(status IN ('SUCCESS', 'SUCCESS_WITH_QUARANTINE')), 'ok', 'failed') AS state,
           max(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS longest
    FROM load_runs GROUP BY ALL
), delays AS (
    SELECT transaction_date::DATE AS run_date,
           count(*) FILTER (loaded_at::DATE - transaction_date::DATE >= 2) AS delayed,
           max(epoch_us(loaded_at) - epoch_us(transaction_date)) / 1e6 AS max_delay_seconds
    FROM stored_transactions GROUP BY ALL
)
SELECT run_date, coalesce(attempts, 0) AS attempts, coalesce(state, 'missed') AS day_state,
       longest AS longest_run_seconds, coalesce(delayed, 0) AS delayed_count, max_delay_seconds
FROM days LEFT JOIN runs USING (run_date) LEFT JOIN delays USING (run_date)
