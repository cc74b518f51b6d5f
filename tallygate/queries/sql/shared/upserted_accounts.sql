-- uses: fitting_accounts
-- The account master after the whole account feed, as one batch.
WITH founders AS (
    FROM fitting_accounts
    WHERE account_id NOT IN (SELECT account_id FROM stored_accounts)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY account_id)
), latest AS (
    FROM fitting_accounts QUALIFY line_id = max(line_id) OVER (PARTITION BY account_id)
)
SELECT account_id, a.customer_id, a.bsb, a.account_number, a.account_type, a.open_date,
       coalesce(l.balance, a.balance)::DOUBLE AS balance, a.credit_limit::DOUBLE AS credit_limit,
       if(l.line_id IS NULL, a.loaded_at, TIMESTAMP '2024-02-01') AS loaded_at,
       l.line_id IS NOT NULL AS is_upserted
FROM (FROM stored_accounts UNION ALL BY NAME FROM founders) a
LEFT JOIN latest l USING (account_id)
