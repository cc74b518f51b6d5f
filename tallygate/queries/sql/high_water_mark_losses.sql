-- uses: daily_loads
SELECT line_id, batch_date, transaction_id, account_id, transaction_date,
       greatest(
           (SELECT high_water FROM stored_mark),
           (SELECT max(transaction_date) FROM daily_loads e
            WHERE e.loaded AND e.batch_date < d.batch_date)
       ) AS high_water
FROM daily_loads d
WHERE good
  AND transaction_id NOT IN (SELECT transaction_id FROM stored_transactions)
  AND transaction_id NOT IN (SELECT transaction_id FROM daily_loads WHERE loaded)
