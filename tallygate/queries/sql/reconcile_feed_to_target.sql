-- uses: batch_outcomes
SELECT batch_date, outcome, count(*) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS amount_total,
       count(*) - count(amount) AS rows_without_amount
FROM batch_outcomes
GROUP BY ALL
