WITH stamped AS (
    SELECT 'transactions' AS target, transaction_id AS record_key, loaded_at AS stamp,
           transaction_date
    FROM stored_transactions
    UNION ALL
    SELECT 'quarantine', entry_id::VARCHAR, quarantined_at, NULL FROM stored_quarantine
), judged AS (
    SELECT *, (
        SELECT min(run_id) FROM load_runs
        WHERE run_date >= DATE '2023-11-01' AND stamp BETWEEN started_at AND completed_at
    ) AS withdrawn_run_id
    FROM stamped
)
SELECT target, record_key, withdrawn_run_id, (
    SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01')
    FROM judged WHERE withdrawn_run_id IS NULL
) AS high_water
FROM judged
