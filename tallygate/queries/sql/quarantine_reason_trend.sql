WITH entries AS (
    SELECT quarantined_at::DATE AS quarantine_day,
           if(list_unique(failure_reasons) > 0, list_distinct(failure_reasons), ['(none)'])
               AS reasons,
           count(*) OVER (PARTITION BY quarantined_at::DATE) AS day_total
    FROM stored_quarantine
)
SELECT quarantine_day, reason, count(*) AS entry_count,
       count(*) FILTER (len(reasons) = 1) AS sole_count, count(*) / min(day_total) AS day_share
FROM (SELECT *, unnest(reasons) AS reason FROM entries)
GROUP BY ALL
