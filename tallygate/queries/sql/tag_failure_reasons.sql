-- uses: batch_reasons
SELECT line_id, generate_subscripts(reasons, 1)::INT AS position, unnest(reasons) AS reason
FROM (SELECT line_id, string_split(failure_reasons, ';') AS reasons FROM batch_reasons)
