WITH texts AS (
    SELECT entry_id,
           coalesce(list_aggregate([r || ';' FOR r IN failure_reasons], 'string_agg', ''), '')
               AS reasons_text,
           [t FOR t IN string_split(reasons_text, ';') IF t <> ''] AS tokens
    FROM stored_quarantine
)
SELECT entry_id, generate_subscripts(tokens, 1)::INT AS position, unnest(tokens) AS reason,
       reasons_text
FROM texts
UNION ALL
SELECT entry_id, 0, NULL, reasons_text FROM texts WHERE len(tokens) = 0
