-- uses: transaction_text, upserted_accounts
SELECT line_id, transaction_id, account_id, 'unknown_account_id' AS reason
FROM transaction_text ANTI JOIN upserted_accounts USING (account_id)
WHERE account_id IS NOT NULL
