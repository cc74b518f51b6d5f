-- uses: first_fitting
SELECT date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT account_id) AS account_count, sum(amount)::DOUBLE AS amount_total,
       max(transaction_date) AS latest_transaction
FROM first_fitting
GROUP BY ALL
