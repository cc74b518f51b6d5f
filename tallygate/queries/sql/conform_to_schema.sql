-- uses: typed_transactions
SELECT line_id,
       if(length(transaction_id) <= 36, transaction_id, NULL) AS transaction_id,
       if(length(account_id) <= 20, account_id, NULL) AS account_id,
       if(length(bsb) <= 7, bsb, NULL) AS bsb,
       if(length(account_number) <= 10, account_number, NULL) AS account_number,
       transaction_date,
       amount::DOUBLE AS amount,
       if(length(transaction_type) <= 20, transaction_type, NULL) AS transaction_type,
       if(length(merchant_name) <= 100, merchant_name, NULL) AS merchant_name,
       if(length(merchant_category) <= 50, merchant_category, NULL) AS merchant_category,
       if(length(merchant_state) <= 3, merchant_state, NULL) AS merchant_state,
       description,
       balance_after::DOUBLE AS balance_after,
       if(length(channel) <= 20, channel, NULL) AS channel,
       if(length(status) <= 20, status, NULL) AS status,
       TIMESTAMP '2024-02-01' AS loaded_at
FROM typed_transactions
