-- uses: formats, delivered_records
WITH readings AS (
    SELECT line_id, delivery, is_malformed, names,
           [if(f IN missing, NULL, f) FOR f IN fields] AS texts,
           [if(regexp_full_match(f, date_format) AND f >= '0001', try_cast(f AS DATE), NULL)
            FOR f IN fields] AS dates,
           [if(regexp_full_match(f, money_format), try_cast(f AS DECIMAL(38, 18)), NULL)
            FOR f IN fields] AS exact,
           [if(abs(x) < 9999999999.995, round(x, 2)::DECIMAL(12, 2)::DOUBLE, NULL)
            FOR x IN exact] AS money
    FROM delivered_records, formats
    WHERE file_name = 'accounts.csv'
)
SELECT line_id, delivery, is_malformed,
       texts[list_position(names, 'account_id')] AS account_id,
       texts[list_position(names, 'customer_id')] AS customer_id,
       texts[list_position(names, 'bsb')] AS bsb,
       texts[list_position(names, 'account_number')] AS account_number,
       texts[list_position(names, 'account_type')] AS account_type,
       dates[list_position(names, 'open_date')] AS open_date,
       money[list_position(names, 'balance')] AS balance,
       money[list_position(names, 'credit_limit')] AS credit_limit
FROM readings
