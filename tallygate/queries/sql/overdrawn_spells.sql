-- uses: postings
WITH balances AS (
    SELECT account_id, sequence_no, transaction_date, balance + net AS running,
           running < -coalesce(credit_limit, 0) AS is_over
    FROM postings JOIN stored_accounts USING (account_id)
), spells AS (
    SELECT account_id, min(transaction_date) AS started_at, max(sequence_no) AS last_no,
           count(*) AS transaction_count, min(running)::DOUBLE AS lowest_balance
    FROM (
        SELECT *, sequence_no - row_number() OVER (PARTITION BY account_id ORDER BY sequence_no)
                      AS island
        FROM balances WHERE is_over
    )
    GROUP BY account_id, island
)
SELECT s.account_id, row_number() OVER (PARTITION BY s.account_id ORDER BY last_no) AS spell_no,
       started_at, b.transaction_date AS recovered_at, transaction_count, lowest_balance
FROM spells s
LEFT JOIN balances b ON b.account_id = s.account_id AND b.sequence_no = s.last_no + 1
