WITH categories AS (
    SELECT merchant_category, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS frequency,
           avg(amount) AS avg_amount, stddev_samp(amount) AS std_dev
    FROM stored_transactions WHERE merchant_category IS NOT NULL GROUP BY merchant_category
), merchants AS (
    SELECT merchant_category,
           array_to_string(list(merchant_name ORDER BY copies DESC, merchant_name)[:5], ';') AS top
    FROM (
        SELECT merchant_category, merchant_name, count(*) AS copies
        FROM stored_transactions WHERE merchant_name IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
), channels AS (
    SELECT merchant_category, string_agg(channel, ';' ORDER BY channel) AS usual
    FROM (
        SELECT merchant_category, channel, count(*) AS copies FROM stored_transactions GROUP BY ALL
    ) JOIN categories USING (merchant_category)
    WHERE copies * 100 >= row_count * 5
    GROUP BY ALL
)
SELECT categories.*, top AS top_merchants, usual AS channels
FROM categories
LEFT JOIN merchants USING (merchant_category)
LEFT JOIN channels USING (merchant_category)
