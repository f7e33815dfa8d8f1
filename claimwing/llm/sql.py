"""Independent reference implementations of selected queries, in plain DuckDB SQL over a `documents` view."""

EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW same_text AS (PARTITION BY text)
"""

NEAR_COPIES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT ours.doc_id, theirs.doc_id AS other_id, count(*) AS n_shared
    FROM shingles AS ours JOIN shingles AS theirs USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes AS ours USING (doc_id) JOIN sizes AS theirs ON theirs.doc_id = other_id
    WHERE 100 * n_shared >= 85 * (ours.n_shingles + theirs.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

DOCUMENTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (
    SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS parts, text IS NULL AS is_null FROM documents
), numbered AS (
    SELECT doc_id, source, is_null, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM numbered
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS is_boilerplate FROM lines
)
SELECT doc_id,
       source,
       CASE WHEN NOT is_null
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '')
       END AS text,
       CAST(count(*) FILTER (is_boilerplate) AS INTEGER) AS n_lines_removed
FROM judged
GROUP BY doc_id, source, is_null
"""
