-- uses: postings
WITH checked AS (
    SELECT transaction_id, account_id, balance_after,
           lag(transaction_id) OVER in_time AS previous_id,
           lag(balance_after) OVER in_time + net - lag(net) OVER in_time AS expected
    FROM postings
    WHERE balance_after IS NOT NULL
    WINDOW in_time AS (PARTITION BY account_id ORDER BY sequence_no)
)
SELECT transaction_id, account_id, previous_id, expected::DOUBLE AS expected_balance,
       (balance_after - expected)::DOUBLE AS gap
FROM checked
WHERE balance_after <> expected
