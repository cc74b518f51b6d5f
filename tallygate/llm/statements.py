"""DuckDB reference implementations of the queries expressible in SQL, used to verify results."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normal AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY squeezed ORDER BY characters DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size,
       doc_id = keep_id AS kept,
       sha256(squeezed) AS text_sha256
FROM normal
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(least(len(words), greatest(len(words) - 3, 1))),
        lambda i: array_to_string(words[i + 1 : i + 4], ' '))) AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

# Covers only the leading columns of ``archive_round_trip``, which can be derived from the payloads.
ARCHIVED_PAYLOADS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages), judged AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original,
           strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM judged
"""
