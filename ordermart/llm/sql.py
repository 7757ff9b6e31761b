"""What the queries compute, where plain DuckDB SQL can say it. Tests compare the two."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 80 * (a.n_shingles + b.n_shingles - overlap)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
