-- uses: recounted_runs
SELECT run_id, r.status AS logged_status, found_rejected,
       CASE WHEN r.status = 'FAILED' THEN 'FAILED'
            WHEN found_rejected > 0 THEN 'SUCCESS_WITH_QUARANTINE' ELSE 'SUCCESS' END AS status,
       CASE WHEN r.status = 'FAILED' THEN r.quality_issues
            ELSE nullif(found_rejected, 0) || ' row(s) routed to raw.transactions_quarantine'
       END AS quality_issues
FROM recounted_runs r
