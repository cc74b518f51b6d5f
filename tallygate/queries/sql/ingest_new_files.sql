-- uses: daily_loads
SELECT transaction_id, account_id, transaction_date, amount::DOUBLE AS amount, status,
       run_time AS loaded_at
FROM daily_loads WHERE loaded
