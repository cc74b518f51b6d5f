-- uses: delivered_transactions as transaction_feed, typed_transactions
SELECT line_id, delivery, is_malformed, transaction_id, account_id, bsb, account_number,
       transaction_date, amount::DOUBLE AS amount, transaction_type, merchant_name,
       merchant_category, merchant_state, description, balance_after::DOUBLE AS balance_after,
       channel, status
FROM typed_transactions
JOIN (SELECT line_id, delivery, is_malformed FROM transaction_feed) USING (line_id)
