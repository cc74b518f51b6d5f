-- Each past run with the rows that were stamped while it ran.
SELECT *,
       (SELECT count(*) FROM stored_transactions
        WHERE loaded_at BETWEEN started_at AND completed_at) AS found_ingested,
       (SELECT count(*) FROM stored_quarantine
        WHERE quarantined_at BETWEEN started_at AND completed_at) AS found_rejected
FROM load_runs
