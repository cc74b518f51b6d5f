-- uses: daily_loads, fitting_accounts
WITH days AS (SELECT batch_date FROM transaction_feed UNION SELECT batch_date FROM account_feed)
SELECT days.batch_date,
       greatest(
           (SELECT high_water FROM stored_mark),
           (SELECT max(transaction_date) FROM daily_loads e
            WHERE e.loaded AND e.batch_date < days.batch_date)
       ) AS high_water,
       count(*) FILTER (loaded) AS rows_ingested,
       count(*) FILTER (good AND NOT loaded) AS rows_skipped,
       count(*) FILTER (NOT good) AS rows_rejected,
       (SELECT count(DISTINCT account_id) FROM fitting_accounts a
        WHERE a.batch_date = days.batch_date) AS accounts_upserted,
       if(rows_rejected > 0, 'SUCCESS_WITH_QUARANTINE', 'SUCCESS') AS status
FROM days LEFT JOIN daily_loads USING (batch_date)
GROUP BY days.batch_date
