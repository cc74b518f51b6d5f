-- uses: feed_fields
WITH limits(column_name, width, required) AS (VALUES
    ('transaction_id', 36, true), ('account_id', 20, true), ('bsb', 7, true),
    ('account_number', 10, true), ('transaction_date', NULL, true), ('amount', NULL, true),
    ('transaction_type', 20, true), ('merchant_name', 100, false), ('merchant_category', 50, false),
    ('merchant_state', 3, false), ('balance_after', NULL, false), ('channel', 20, false),
    ('status', 20, false), ('customer_id', 20, true), ('account_type', 30, true),
    ('open_date', NULL, true), ('balance', NULL, true), ('credit_limit', NULL, false)
)
SELECT feed, line_id, column_name,
       CASE WHEN required AND value IS NULL THEN 'null_required'
            WHEN length(value) > width THEN 'too_long'
            WHEN column_name IN ('amount', 'balance_after', 'balance', 'credit_limit')
                 AND regexp_full_match(value, money_format)
                 AND abs(try_cast(value AS DECIMAL(38, 18))) >= 9999999999.995
                THEN 'numeric_overflow'
       END AS violation,
       length(value)::INT AS value_length
FROM feed_fields JOIN limits USING (column_name), formats
WHERE violation IS NOT NULL
