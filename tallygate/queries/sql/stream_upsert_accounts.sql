-- uses: fitting_accounts
WITH founders AS (
    FROM fitting_accounts ANTI JOIN stored_accounts USING (account_id)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY batch_date, line_id) = 1
), latest AS (
    FROM fitting_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY batch_date DESC, line_id DESC) = 1
)
SELECT account_id, a.customer_id, a.bsb, a.account_number, a.account_type, a.open_date,
       coalesce(l.balance, a.balance)::DOUBLE AS balance, a.credit_limit::DOUBLE AS credit_limit,
       coalesce(l.batch_date + INTERVAL 6 HOUR, a.loaded_at) AS loaded_at
FROM (FROM stored_accounts UNION ALL BY NAME FROM founders) a
LEFT JOIN latest l USING (account_id)
