-- uses: fitting_accounts
WITH RECURSIVE records AS (
    SELECT account_id, customer_id, bsb, account_number FROM stored_accounts
    UNION
    SELECT account_id, customer_id, bsb, account_number FROM fitting_accounts
), links AS (
    SELECT a.account_id, b.account_id AS other FROM records a JOIN records b USING (customer_id)
    UNION
    SELECT a.account_id, b.account_id FROM records a JOIN records b USING (bsb, account_number)
), reached AS (
    FROM links
    UNION
    SELECT r.account_id, l.other FROM reached r JOIN links l ON l.account_id = r.other
)
SELECT account_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY account_id
