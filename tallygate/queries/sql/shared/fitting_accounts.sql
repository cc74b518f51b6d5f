-- uses: account_text
-- The account rows that fit the master, as they would be stored.
SELECT a.* REPLACE (
    try_cast(open_date AS DATE) AS open_date,
    try_cast(round(try_cast(balance AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS balance,
    try_cast(round(try_cast(credit_limit AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS credit_limit
)
FROM account_text a, formats
WHERE length(account_id) <= 20 AND length(customer_id) <= 20 AND length(bsb) <= 7
  AND length(account_number) <= 10 AND length(account_type) <= 30
  AND regexp_full_match(open_date, date_format) AND year(try_cast(open_date AS DATE)) >= 1
  AND regexp_full_match(balance, money_format)
  AND abs(try_cast(balance AS DECIMAL(38, 18))) < 9999999999.995
  AND (credit_limit IS NULL
       OR regexp_full_match(credit_limit, money_format)
          AND abs(try_cast(credit_limit AS DECIMAL(38, 18))) < 9999999999.995)
