-- uses: one_batch, stored_mark
-- What the incremental load does with each row of the batch.
SELECT b.*, CASE
    WHEN NOT good THEN 'quarantined'
    WHEN transaction_id IN (SELECT transaction_id FROM stored_transactions) THEN 'already_stored'
    WHEN transaction_date <= high_water THEN 'late'
    ELSE 'loaded'
END AS outcome
FROM one_batch b, stored_mark
