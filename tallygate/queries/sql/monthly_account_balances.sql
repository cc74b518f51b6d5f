WITH dated AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM stored_transactions
), months AS (
    SELECT account_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated GROUP BY account_id
), totals AS (
    SELECT account_id, month_start, count(transaction_id) AS transaction_count,
           coalesce(sum(amount) FILTER (transaction_type = 'CREDIT'), 0) AS credits,
           coalesce(sum(amount) FILTER (transaction_type <> 'CREDIT'), 0) AS debits
    FROM months LEFT JOIN dated USING (account_id, month_start)
    GROUP BY ALL
), closed AS (
    SELECT totals.*,
           balance + sum(credits - debits) OVER (PARTITION BY account_id ORDER BY month_start)
               AS closing
    FROM totals JOIN stored_accounts USING (account_id)
)
SELECT account_id, month_start, transaction_count,
       (closing - credits + debits)::DOUBLE AS opening_balance, credits::DOUBLE AS credit_total,
       debits::DOUBLE AS debit_total, closing::DOUBLE AS closing_balance
FROM closed
