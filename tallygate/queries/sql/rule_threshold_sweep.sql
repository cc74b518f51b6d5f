-- uses: typed_transactions
WITH tested AS (
    SELECT amount_limit::BIGINT AS amount_limit, max_age_years, account_id,
           abs(exact_amount) > amount_limit AS is_large,
           transaction_date < DATE '2024-02-01' - 365 * max_age_years AS is_old
    FROM unnest([1000, 10000, 100000, 1000000]) amounts(amount_limit)
    JOIN unnest([1, 3, 5]) ages(max_age_years) ON true
    LEFT JOIN typed_transactions ON true
)
SELECT amount_limit, max_age_years,
       count(*) FILTER (is_large) AS over_amount,
       count(*) FILTER (is_old) AS too_old,
       count(*) FILTER (is_large OR is_old) AS rejected,
       count(DISTINCT account_id) FILTER (is_large OR is_old) AS rejected_accounts
FROM tested
GROUP BY ALL
