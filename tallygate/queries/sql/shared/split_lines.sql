-- Every delivered line with its unquoted fields, which are null if its quoting is broken.
SELECT line_id, delivery, file_name, line,
       line_id = min(line_id) OVER (PARTITION BY delivery, file_name) AS is_header,
       CASE WHEN regexp_full_match(line || ',', '(' || field || ')+') THEN [
           if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
           FOR f IN regexp_extract_all(line || ',', field, 1)
       ] END AS fields
FROM source_lines, (SELECT '("(?:[^"]|"")*"|[^",\r\n]*),' AS field)
