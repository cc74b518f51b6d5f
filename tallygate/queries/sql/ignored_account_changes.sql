-- uses: fitting_accounts
WITH latest AS (
    FROM fitting_accounts QUALIFY line_id = max(line_id) OVER (PARTITION BY account_id)
), compared AS (
    SELECT account_id,
           unnest(['customer_id', 'bsb', 'account_number', 'account_type', 'open_date',
                   'credit_limit']) AS column_name,
           unnest([s.customer_id, s.bsb, s.account_number, s.account_type, s.open_date::VARCHAR,
                   s.credit_limit::VARCHAR]) AS stored_value,
           unnest([f.customer_id, f.bsb, f.account_number, f.account_type, f.open_date::VARCHAR,
                   f.credit_limit::VARCHAR]) AS feed_value,
           line_id
    FROM stored_accounts s JOIN latest f USING (account_id)
)
FROM compared WHERE stored_value IS DISTINCT FROM feed_value
