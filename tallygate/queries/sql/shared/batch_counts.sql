-- uses: batch_outcomes
-- The counts and status of the batch's run.
SELECT count(*) FILTER (outcome = 'loaded') AS loaded,
       count(*) FILTER (outcome IN ('late', 'already_stored')) AS skipped,
       count(*) FILTER (NOT good) AS rejected,
       if(rejected > 0, 'SUCCESS_WITH_QUARANTINE', 'SUCCESS') AS run_status
FROM batch_outcomes
