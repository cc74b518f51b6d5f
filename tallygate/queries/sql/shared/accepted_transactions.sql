-- uses: delivered_transactions
-- The well-formed transaction records of complete deliveries.
FROM delivered_transactions WHERE complete AND NOT is_malformed
