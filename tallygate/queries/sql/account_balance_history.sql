-- uses: fitting_accounts
WITH daily AS (
    SELECT account_id, batch_date, arg_max(balance, line_id) AS balance
    FROM fitting_accounts GROUP BY ALL
), changes AS (
    FROM daily
    QUALIFY balance IS DISTINCT FROM lag(balance) OVER (PARTITION BY account_id ORDER BY batch_date)
)
SELECT account_id, (row_number() OVER by_day)::INT AS version, balance::DOUBLE AS balance,
       batch_date AS valid_from, lead(batch_date) OVER by_day AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW by_day AS (PARTITION BY account_id ORDER BY batch_date)
