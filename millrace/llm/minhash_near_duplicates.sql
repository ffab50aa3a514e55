WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i + 1 : i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT one.doc_id AS node, other.doc_id AS neighbour
    FROM (shingles JOIN sizes USING (doc_id)) AS one
    JOIN (shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    GROUP BY node, neighbour, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
),
reach (doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, neighbour FROM reach JOIN links USING (node)
)
SELECT doc_id, n_shingles, min(node) AS component_id, min(node) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
