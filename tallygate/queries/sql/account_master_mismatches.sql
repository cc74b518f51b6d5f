SELECT account_id, count(*) AS transaction_count,
       count(*) FILTER (t.bsb <> a.bsb) AS bsb_mismatches,
       count(*) FILTER (t.account_number <> a.account_number) AS number_mismatches,
       count(*) FILTER (t.account_number <> a.account_number
           AND ltrim(t.account_number, '0') = ltrim(a.account_number, '0')) AS lost_zeros,
       count(*) FILTER (transaction_date < open_date) AS before_opening
FROM stored_transactions t JOIN stored_accounts a USING (account_id)
GROUP BY account_id
HAVING bsb_mismatches + number_mismatches + before_opening > 0
