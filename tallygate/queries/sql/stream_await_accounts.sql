-- uses: transaction_text, fitting_accounts
WITH waits AS (
    SELECT line_id, account_id, arrived_on - batch_date AS wait
    FROM transaction_text
    ANTI JOIN stored_accounts USING (account_id)
    LEFT JOIN (
        SELECT account_id, min(batch_date) AS arrived_on FROM fitting_accounts GROUP BY ALL
    ) USING (account_id)
    WHERE account_id IS NOT NULL
)
SELECT line_id, account_id,
       CASE WHEN wait <= 0 THEN 'known' WHEN wait <= 30 THEN 'released' ELSE 'orphan' END
           AS outcome,
       if(wait <= 30, greatest(wait, 0), NULL)::INT AS days_waited
FROM waits
