-- uses: batch_reasons
SELECT line_id, transaction_id, date_text AS transaction_date, amount_text AS amount,
       failure_reasons, TIMESTAMP '2024-02-01' AS quarantined_at, 'manual__2024-02-01' AS dag_run_id
FROM batch_reasons WHERE NOT good
