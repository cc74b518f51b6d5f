-- uses: typed_transactions
SELECT date_trunc('hour', transaction_date) AS hour_start,
       coalesce(channel, '(missing)') AS channel, count(*) AS row_count,
       sum(if(transaction_type = 'DEBIT', amount, 0))::DOUBLE AS debit_total,
       sum(if(transaction_type = 'CREDIT', amount, 0))::DOUBLE AS credit_total
FROM typed_transactions
WHERE fits
GROUP BY ALL
