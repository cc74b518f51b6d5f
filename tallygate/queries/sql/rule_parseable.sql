-- uses: feed_fields
SELECT feed, line_id, column_name, value AS raw_value, 'unparseable_' || column_name AS reason
FROM feed_fields, formats
WHERE value IS NOT NULL AND NOT CASE
    WHEN column_name IN ('amount', 'balance_after', 'balance', 'credit_limit')
        THEN regexp_full_match(value, money_format)
    WHEN column_name IN ('transaction_date', 'open_date')
        THEN regexp_full_match(value, if(column_name = 'open_date', date_format, time_format))
             AND value >= '0001' AND try_cast(value AS TIMESTAMP) IS NOT NULL
END
