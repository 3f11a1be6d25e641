WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS neighbor
    FROM usable one
    JOIN usable other ON one.label = other.label AND len(one.vector) = len(other.vector) AND one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.98
), reached(vec_id, member) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.neighbor FROM reached JOIN links ON links.vec_id = reached.member
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(member) AS component_id,
       min(member) = vec_id AS kept
FROM reached
GROUP BY vec_id
