-- uses: batch_counts, upserted_accounts
SELECT 'transactions' AS target, transaction_id AS record_key, amount::DOUBLE AS figure,
       status AS detail
FROM batch_outcomes WHERE outcome = 'loaded'
UNION ALL
SELECT 'quarantine', line_id::VARCHAR, NULL, transaction_id FROM batch_outcomes WHERE NOT good
UNION ALL
SELECT 'accounts', account_id, balance, account_type FROM upserted_accounts WHERE is_upserted
UNION ALL
SELECT 'runs', (SELECT coalesce(max(run_id), 0) + 1 FROM load_runs)::VARCHAR, loaded, run_status
FROM batch_counts
