-- uses: batch_counts, fitting_accounts
SELECT (SELECT count(DISTINCT account_id) FROM fitting_accounts) AS accounts_upserted,
       loaded AS rows_ingested, skipped AS rows_skipped, rejected AS rows_rejected
FROM batch_counts
