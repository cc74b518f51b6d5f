SELECT *, total_transactions // nullif(account_count, 0) AS avg_per_account
FROM (SELECT count(*) AS total_transactions FROM stored_transactions),
     (SELECT count(*) AS account_count FROM stored_accounts)
