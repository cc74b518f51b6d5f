-- uses: formats
-- The transaction feed with its missing fields as nulls.
SELECT line_id, batch_date, UNNEST(fields)
FROM (
    SELECT line_id, batch_date, {
        transaction_id: if(transaction_id IN missing, NULL, transaction_id),
        account_id: if(account_id IN missing, NULL, account_id),
        bsb: if(bsb IN missing, NULL, bsb),
        account_number: if(account_number IN missing, NULL, account_number),
        transaction_date: if(transaction_date IN missing, NULL, transaction_date),
        amount: if(amount IN missing, NULL, amount),
        transaction_type: if(transaction_type IN missing, NULL, transaction_type),
        merchant_name: if(merchant_name IN missing, NULL, merchant_name),
        merchant_category: if(merchant_category IN missing, NULL, merchant_category),
        merchant_state: if(merchant_state IN missing, NULL, merchant_state),
        description: if(description IN missing, NULL, description),
        balance_after: if(balance_after IN missing, NULL, balance_after),
        channel: if(channel IN missing, NULL, channel),
        status: if(status IN missing, NULL, status)
    } AS fields
    FROM transaction_feed, formats
)
