-- uses: recounted_runs
SELECT run_id, run_date, found_ingested, found_rejected,
       found_ingested - coalesce(rows_ingested, 0) AS ingested_gap,
       found_rejected - coalesce(rows_rejected, 0) AS rejected_gap
FROM recounted_runs
WHERE ingested_gap <> 0 OR rejected_gap <> 0
