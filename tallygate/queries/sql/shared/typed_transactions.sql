-- uses: transaction_text
-- Every feed row as it would be stored, whether it fits, and whether its payment is plausible.
WITH parsed AS (
    SELECT t.* RENAME (
               transaction_date AS date_text, amount AS amount_text, balance_after AS balance_text
           ),
           CASE WHEN regexp_full_match(t.transaction_date, time_format)
                 AND t.transaction_date >= '0001'
                THEN try_cast(t.transaction_date AS TIMESTAMP) END AS moment,
           CASE WHEN regexp_full_match(t.amount, money_format)
                THEN try_cast(t.amount AS DECIMAL(38, 18)) END AS exact_amount,
           CASE WHEN regexp_full_match(t.balance_after, money_format)
                THEN try_cast(t.balance_after AS DECIMAL(38, 18)) END AS exact_balance
    FROM transaction_text t, formats
), typed AS (
    SELECT * RENAME (moment AS transaction_date),
           CASE WHEN abs(exact_amount) < 9999999999.995
                THEN round(exact_amount, 2)::DECIMAL(12, 2) END AS amount,
           CASE WHEN abs(exact_balance) < 9999999999.995
                THEN round(exact_balance, 2)::DECIMAL(12, 2) END AS balance_after
    FROM parsed
)
SELECT *,
       transaction_id IS NULL OR account_id IS NULL OR date_text IS NULL OR amount_text IS NULL
           OR transaction_type IS NULL AS lacks_critical,
       nullif(concat_ws(';',
           if(date_text IS NOT NULL AND transaction_date IS NULL,
              'unparseable_transaction_date', NULL),
           if(amount_text IS NOT NULL AND exact_amount IS NULL, 'unparseable_amount', NULL),
           if(balance_text IS NOT NULL AND exact_balance IS NULL,
              'unparseable_balance_after', NULL)
       ), '') AS unreadable,
       nullif(concat_ws(';',
           if(bsb IS NULL, 'null_required_bsb', NULL),
           if(account_number IS NULL, 'null_required_account_number', NULL),
           if(length(transaction_id) > 36, 'too_long_transaction_id', NULL),
           if(length(account_id) > 20, 'too_long_account_id', NULL),
           if(length(bsb) > 7, 'too_long_bsb', NULL),
           if(length(account_number) > 10, 'too_long_account_number', NULL),
           if(length(transaction_type) > 20, 'too_long_transaction_type', NULL),
           if(length(merchant_name) > 100, 'too_long_merchant_name', NULL),
           if(length(merchant_category) > 50, 'too_long_merchant_category', NULL),
           if(length(merchant_state) > 3, 'too_long_merchant_state', NULL),
           if(length(channel) > 20, 'too_long_channel', NULL),
           if(length(status) > 20, 'too_long_status', NULL),
           if(exact_amount IS NOT NULL AND amount IS NULL, 'numeric_overflow_amount', NULL),
           if(exact_balance IS NOT NULL AND balance_after IS NULL,
              'numeric_overflow_balance_after', NULL)
       ), '') AS beyond_limits,
       NOT lacks_critical AND unreadable IS NULL AND beyond_limits IS NULL AS fits,
       fits AND transaction_type IN ('DEBIT', 'CREDIT')
           AND exact_amount BETWEEN 0 AND 1000000 AS usable
FROM typed
