-- uses: delivered_records
WITH layouts(file_name, expected) AS (VALUES
    ('transactions.csv', ['transaction_id', 'account_id', 'bsb', 'account_number',
        'transaction_date', 'amount', 'transaction_type', 'merchant_name', 'merchant_category',
        'merchant_state', 'description', 'balance_after', 'channel', 'status']),
    ('accounts.csv', ['account_id', 'customer_id', 'bsb', 'account_number', 'account_type',
        'open_date', 'balance', 'credit_limit'])
), headers AS (
    SELECT delivery, file_name, expected,
           coalesce(list_filter(fields, lambda n, i: list_position(fields, n) = i), []) AS names
    FROM split_lines JOIN layouts USING (file_name)
    WHERE is_header
), counts AS (
    SELECT delivery, file_name, count(*) AS records, count(*) FILTER (is_malformed) AS malformed
    FROM delivered_records GROUP BY ALL
)
SELECT delivery, file_name,
       list_aggregate([n FOR n IN expected IF n NOT IN names], 'string_agg', ';') AS absent_columns,
       list_aggregate([n FOR n IN names IF n NOT IN expected], 'string_agg', ';') AS extra_columns,
       [n FOR n IN names IF n IN expected] <> [n FOR n IN expected IF n IN names] AS is_reordered,
       coalesce(records, 0) AS record_count, coalesce(malformed, 0) AS malformed_count
FROM headers LEFT JOIN counts USING (delivery, file_name)
