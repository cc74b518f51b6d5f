-- uses: formats
-- The account feed with its missing fields as nulls.
SELECT line_id, batch_date, UNNEST(fields)
FROM (
    SELECT line_id, batch_date, {
        account_id: if(account_id IN missing, NULL, account_id),
        customer_id: if(customer_id IN missing, NULL, customer_id),
        bsb: if(bsb IN missing, NULL, bsb),
        account_number: if(account_number IN missing, NULL, account_number),
        account_type: if(account_type IN missing, NULL, account_type),
        open_date: if(open_date IN missing, NULL, open_date),
        balance: if(balance IN missing, NULL, balance),
        credit_limit: if(credit_limit IN missing, NULL, credit_limit)
    } AS fields
    FROM account_feed, formats
)
