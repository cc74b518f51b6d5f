-- uses: batch_reasons
-- One row per feed row and rule that it breaks, with the row's text as it was received.
SELECT f.*, unnest(string_split(r.failure_reasons, ';')) AS reason
FROM transaction_feed f JOIN batch_reasons r USING (line_id)
