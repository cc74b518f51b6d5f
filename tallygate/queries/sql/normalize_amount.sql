-- uses: typed_transactions
SELECT line_id, f.amount, if(abs(t.amount) < 0.5, 0.5, abs(t.amount))::DOUBLE AS normalized_amount
FROM transaction_feed f JOIN typed_transactions t USING (line_id)
