WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT own.vec_id, other.vec_id AS other_id
    FROM usable AS own JOIN usable AS other ON own.vec_id <> other.vec_id
    WHERE CASE WHEN len(own.vector) = len(other.vector) THEN list_cosine_similarity(own.vector, other.vector) >= 0.9 END
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT links.vec_id, reached FROM reachable JOIN links ON links.other_id = reachable.vec_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(reached) AS component_id,
    min(reached) = vec_id AS kept
FROM reachable
GROUP BY vec_id
