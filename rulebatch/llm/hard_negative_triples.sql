WITH vectors AS (
    SELECT vec_id, label,
        list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL
        AND list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), FALSE)))
), scores AS (
    SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS is_alike,
        list_inner_product(a.vector, v.vector)::BIGINT AS score
    FROM vectors a
    JOIN vectors v ON v.vec_id <> a.vec_id
    WHERE a.vec_id % 50 = 0
), positives AS (
    FROM scores
    WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p
JOIN scores n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
