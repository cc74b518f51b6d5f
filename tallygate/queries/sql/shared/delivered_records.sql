-- uses: split_lines
-- The records of every delivered file, each with the names in its file's header.
SELECT r.line_id, delivery, file_name, h.fields AS names,
       NOT coalesce(len(r.fields) = len(h.fields), false) AS is_malformed,
       if(is_malformed, NULL, r.fields) AS fields
FROM split_lines r
JOIN split_lines h USING (delivery, file_name)
WHERE h.is_header AND NOT r.is_header AND r.line <> ''
