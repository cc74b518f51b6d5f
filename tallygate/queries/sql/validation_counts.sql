-- uses: daily_batches
SELECT batch_date, count(*) AS total_count, count(*) FILTER (good) AS good_count,
       count(*) FILTER (NOT good) AS bad_count, bad_count / total_count AS bad_share
FROM daily_batches
GROUP BY batch_date
