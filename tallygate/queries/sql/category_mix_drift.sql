WITH shares AS (
    SELECT merchant_category, weight / sum(weight) OVER () AS share
    FROM merchant_profiles WHERE weight > 0
), seen AS (
    SELECT batch_date, merchant_category, count(*) AS copies
    FROM transaction_feed JOIN shares USING (merchant_category) GROUP BY ALL
), compared AS (
    SELECT batch_date, merchant_category, coalesce(copies, 0) AS observed_count,
           used * share AS expected_count
    FROM (SELECT batch_date, sum(copies) AS used FROM seen GROUP BY ALL)
    JOIN shares ON true
    LEFT JOIN seen USING (batch_date, merchant_category)
)
SELECT *, observed_count / expected_count AS count_ratio,
       sum(pow(observed_count - expected_count, 2) / expected_count) OVER (PARTITION BY batch_date)
           AS batch_chi_square
FROM compared
