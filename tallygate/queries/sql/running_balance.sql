-- uses: postings
SELECT transaction_id, account_id, sequence_no, change::DOUBLE AS signed_amount,
       (balance + net)::DOUBLE AS running_balance
FROM postings LEFT JOIN stored_accounts USING (account_id)
