WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS (
    SELECT one.vec_id AS node, other.vec_id AS neighbour
    FROM usable AS one
    JOIN usable AS other ON one.vec_id != other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector) THEN list_cosine_similarity(one.vector, other.vector) >= 0.9 END
),
reach (vec_id, node) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, neighbour FROM reach JOIN links USING (node)
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
    min(node) AS component_id,
    min(node) = vec_id AS kept
FROM reach
GROUP BY vec_id
