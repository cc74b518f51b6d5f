-- The quarantine with the latest fixes applied, in the shape of the transaction feed.
WITH received AS (
    FROM (SELECT * EXCLUDE (failure_reasons, quarantined_at, dag_run_id) FROM stored_quarantine)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (entry_id))))
), latest AS (
    FROM quarantine_fixes
    QUALIFY row_number() OVER (PARTITION BY entry_id, column_name ORDER BY fix_id DESC) = 1
), corrected AS (
    SELECT entry_id AS line_id, NULL::DATE AS batch_date,
           count(fix_id) OVER (PARTITION BY entry_id) AS fields_fixed,
           column_name, if(fix_id IS NULL, value, new_value) AS value
    FROM received LEFT JOIN latest USING (entry_id, column_name)
)
FROM corrected PIVOT (first(value) FOR column_name IN (
    'transaction_id', 'account_id', 'bsb', 'account_number', 'transaction_date', 'amount',
    'transaction_type', 'merchant_name', 'merchant_category', 'merchant_state', 'description',
    'balance_after', 'channel', 'status'
))
