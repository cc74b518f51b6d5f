-- uses: delivered_records
-- The delivered transaction records in the shape of the transaction feed.
SELECT line_id, delivery, is_malformed, NULL::DATE AS batch_date,
       delivery IN (SELECT delivery FROM source_lines WHERE file_name = 'accounts.csv') AS complete,
       fields[list_position(names, 'transaction_id')] AS transaction_id,
       fields[list_position(names, 'account_id')] AS account_id,
       fields[list_position(names, 'bsb')] AS bsb,
       fields[list_position(names, 'account_number')] AS account_number,
       fields[list_position(names, 'transaction_date')] AS transaction_date,
       fields[list_position(names, 'amount')] AS amount,
       fields[list_position(names, 'transaction_type')] AS transaction_type,
       fields[list_position(names, 'merchant_name')] AS merchant_name,
       fields[list_position(names, 'merchant_category')] AS merchant_category,
       fields[list_position(names, 'merchant_state')] AS merchant_state,
       fields[list_position(names, 'description')] AS description,
       fields[list_position(names, 'balance_after')] AS balance_after,
       fields[list_position(names, 'channel')] AS channel,
       if(is_malformed OR 'status' IN names, fields[list_position(names, 'status')], 'SETTLED')
           AS status
FROM delivered_records
WHERE file_name = 'transactions.csv'
