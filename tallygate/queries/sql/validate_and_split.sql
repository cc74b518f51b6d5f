-- uses: batch_reasons
SELECT line_id, transaction_id, good AS is_good, failure_reasons FROM batch_reasons
