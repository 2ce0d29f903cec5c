-- Each vector's five nearest others of its label, from all their pairs.
WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), pairs AS (
    SELECT a.vec_id, a.label, b.vec_id AS other_id, coalesce(
        list_dot_product(a.vector, b.vector)
            / nullif(sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0), 0
    ) AS score
    FROM vectors a JOIN vectors b ON a.label = b.label AND a.vec_id <> b.vec_id
)
SELECT vec_id, (row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 6) DESC, other_id))::INTEGER AS rank,
    label, other_id, score
FROM pairs
QUALIFY rank <= 5
