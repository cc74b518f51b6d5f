-- uses: typed_transactions
WITH decisions AS (
    FROM typed_transactions
    WHERE fits AND status IN ('SETTLED', 'DECLINED')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY transaction_id)
)
SELECT transaction_id, s.amount::DOUBLE AS amount, coalesce(d.status, s.status) AS status,
       if(line_id IS NULL, s.loaded_at, TIMESTAMP '2024-02-01') AS loaded_at, line_id AS decided_by
FROM stored_transactions s LEFT JOIN decisions d USING (transaction_id)
WHERE s.status = 'PENDING'
