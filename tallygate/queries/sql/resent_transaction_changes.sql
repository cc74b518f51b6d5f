-- uses: typed_transactions
SELECT line_id, transaction_id,
       concat_ws(';',
           if(f.account_id <> s.account_id, 'account_id', NULL),
           if(f.bsb <> s.bsb, 'bsb', NULL),
           if(f.account_number <> s.account_number, 'account_number', NULL),
           if(f.transaction_date <> s.transaction_date, 'transaction_date', NULL),
           if(f.amount <> s.amount, 'amount', NULL),
           if(f.transaction_type <> s.transaction_type, 'transaction_type', NULL),
           if(f.merchant_name IS DISTINCT FROM s.merchant_name, 'merchant_name', NULL),
           if(f.merchant_category IS DISTINCT FROM s.merchant_category, 'merchant_category', NULL),
           if(f.merchant_state IS DISTINCT FROM s.merchant_state, 'merchant_state', NULL),
           if(f.description IS DISTINCT FROM s.description, 'description', NULL),
           if(f.balance_after IS DISTINCT FROM s.balance_after, 'balance_after', NULL),
           if(f.channel IS DISTINCT FROM s.channel, 'channel', NULL),
           if(f.status IS DISTINCT FROM s.status, 'status', NULL)
       ) AS changed_columns,
       s.status AS stored_status, f.status AS feed_status,
       (f.amount - s.amount)::DOUBLE AS amount_change
FROM typed_transactions f JOIN stored_transactions s USING (transaction_id)
WHERE fits AND changed_columns <> ''
