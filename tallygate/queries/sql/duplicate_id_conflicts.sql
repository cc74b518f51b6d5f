-- uses: transaction_text
WITH copies AS (
    SELECT line_id, batch_date, transaction_id,
           [account_id, bsb, account_number, transaction_date, amount, transaction_type,
            merchant_name, merchant_category, merchant_state, description, balance_after, channel,
            status] AS version
    FROM transaction_text
    WHERE transaction_id IS NOT NULL
), ids AS (
    SELECT transaction_id, count(*) AS copies, count(DISTINCT batch_date) AS batch_count,
           count(DISTINCT version) AS versions, min(line_id) AS first_line_id,
           max(line_id) AS last_line_id, list(DISTINCT version) AS seen
    FROM copies
    GROUP BY transaction_id
    HAVING count(*) > 1
)
SELECT * EXCLUDE (seen), list_aggregate(list_filter(
    ['account_id', 'bsb', 'account_number', 'transaction_date', 'amount', 'transaction_type',
     'merchant_name', 'merchant_category', 'merchant_state', 'description', 'balance_after',
     'channel', 'status'],
    lambda name, i: list_bool_or([v[i] IS DISTINCT FROM seen[1][i] FOR v IN seen])
), 'string_agg', ';') AS conflicting_columns
FROM ids
