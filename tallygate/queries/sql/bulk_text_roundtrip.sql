SELECT nullif(COLUMNS(['transaction_id', 'account_id', 'bsb', 'account_number']), '\N'),
       transaction_date, amount::DOUBLE AS amount,
       nullif(COLUMNS('transaction_type|merchant_.*|description'), '\N'),
       balance_after::DOUBLE AS balance_after,
       nullif(COLUMNS(['channel', 'status']), '\N'), loaded_at
FROM stored_transactions
