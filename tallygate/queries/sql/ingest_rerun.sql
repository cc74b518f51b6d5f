-- uses: batch_counts
SELECT attempt, if(attempt = 1, loaded, 0) AS rows_ingested, rejected AS rows_rejected,
       (SELECT count(*) FROM stored_transactions) + loaded AS transaction_rows,
       rejected * run_ids AS quarantine_rows, attempt::BIGINT AS audit_rows
FROM batch_counts, (VALUES (1, 1), (2, 1), (3, 2)) attempts(attempt, run_ids)
