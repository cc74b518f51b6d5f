-- uses: one_batch
-- Every reason to reject each row of the batch, in rule order.
SELECT *, nullif(concat_ws(';',
    if(lacks_critical, 'null_critical_field', NULL),
    if(is_repeat, 'duplicate_transaction_id', NULL),
    if(transaction_type IN ('DEBIT', 'CREDIT'), NULL, 'invalid_transaction_type'),
    if(exact_amount < 0, 'negative_amount', NULL),
    if(transaction_date > TIMESTAMP '2024-02-01', 'future_dated', NULL),
    if(abs(exact_amount) > 1000000, 'amount_over_1000000_threshold', NULL),
    if(transaction_date < TIMESTAMP '2019-02-02', 'transaction_older_than_5_years', NULL),
    unreadable,
    beyond_limits
), '') AS failure_reasons
FROM one_batch
