-- uses: one_batch
SELECT line_id,
       if(good, TIMESTAMP '2024-02-01', NULL) AS loaded_at,
       if(good, NULL, TIMESTAMP '2024-02-01') AS quarantined_at,
       if(good, NULL, 'manual__2024-02-01') AS dag_run_id
FROM one_batch
