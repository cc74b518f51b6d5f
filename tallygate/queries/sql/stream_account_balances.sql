-- uses: typed_transactions
WITH counted AS (
    FROM typed_transactions
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date, line_id) = 1
), balances AS (
    SELECT account_id, line_id, row_number() OVER arrival AS place,
           balance + sum(if(transaction_type = 'CREDIT', amount, -amount)) OVER arrival AS running
    FROM counted JOIN stored_accounts USING (account_id)
    WINDOW arrival AS (PARTITION BY account_id ORDER BY batch_date, line_id)
)
SELECT account_id, count(*) AS transaction_count,
       arg_max(running, place)::DOUBLE AS current_balance, min(running)::DOUBLE AS lowest_balance,
       arg_max(line_id, place) AS last_line_id
FROM balances
GROUP BY account_id
