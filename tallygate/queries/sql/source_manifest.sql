WITH sizes AS (
    SELECT delivery, file_name, sum(strlen(line) + 1)::BIGINT AS size_bytes
    FROM source_lines GROUP BY ALL
), wanted AS (
    SELECT DISTINCT delivery, unnest(['transactions.csv', 'accounts.csv']) AS file_name FROM sizes
)
SELECT delivery, file_name, size_bytes IS NOT NULL AS is_present, size_bytes,
       ((size_bytes + 50000) // 100000) / 10 AS size_mb,
       count(size_bytes) OVER (PARTITION BY delivery) = 2 AS delivery_complete
FROM wanted LEFT JOIN sizes USING (delivery, file_name)
