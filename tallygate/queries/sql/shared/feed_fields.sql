-- uses: transaction_text, account_text
-- One row per field of each row of both feeds; a missing field has a null value.
SELECT 'transaction_feed' AS feed, *
FROM transaction_text
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, batch_date))))
UNION ALL
SELECT 'account_feed', *
FROM account_text
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, batch_date))))
