-- uses: one_batch
SELECT line_id, transaction_id, if(good, 'good', 'bad') AS side FROM one_batch
