-- uses: account_text
WITH digits AS (
    SELECT line_id, nullif(regexp_replace(
        COLUMNS(['account_id', 'customer_id', 'bsb', 'account_number']), '[^0-9]', '', 'g'
    ), '')
    FROM account_text
), restored AS (
    SELECT line_id,
           if(length(account_id) <= 7, 'ACC' || lpad(account_id, 7, '0'), NULL) AS account_id,
           if(length(customer_id) <= 8, 'CUS' || lpad(customer_id, 8, '0'), NULL) AS customer_id,
           if(length(bsb) <= 6, lpad(bsb, 6, '0')[:3] || '-' || lpad(bsb, 6, '0')[4:], NULL) AS bsb,
           if(length(account_number) <= 10, lpad(account_number, 10, '0'), NULL) AS account_number
    FROM digits
)
SELECT r.*,
       coalesce(r.account_id <> a.account_id OR r.customer_id <> a.customer_id
                OR r.bsb <> a.bsb OR r.account_number <> a.account_number, false) AS is_changed
FROM restored r JOIN account_text a USING (line_id)
