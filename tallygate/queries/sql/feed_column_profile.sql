-- uses: feed_fields
WITH counts AS (
    SELECT batch_date, column_name, value, count(*) AS copies
    FROM feed_fields WHERE feed = 'transaction_feed' GROUP BY ALL
)
SELECT batch_date, column_name, sum(copies)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS missing_count,
       count(value) AS distinct_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(copies) FILTER (value IS NOT NULL) AS top_count
FROM counts
GROUP BY ALL
