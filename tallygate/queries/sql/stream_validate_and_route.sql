-- uses: daily_batches
SELECT line_id, if(reasons = '', 'good', 'bad') AS route, nullif(reasons, '') AS failure_reasons
FROM (
    SELECT line_id, concat_ws(';',
        if(lacks_critical, 'null_critical_field', NULL),
        if(transaction_type IN ('DEBIT', 'CREDIT'), NULL, 'invalid_transaction_type'),
        if(exact_amount < 0, 'negative_amount', NULL),
        if(transaction_date > run_time, 'future_dated', NULL),
        if(abs(exact_amount) > 1000000, 'amount_over_1000000_threshold', NULL),
        if(transaction_date < run_time - INTERVAL 1825 DAY, 'transaction_older_than_5_years', NULL),
        unreadable
    ) AS reasons
    FROM daily_batches
)
