-- Each vector's mean cosine with the other vectors of its label, from all their pairs.
WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)
SELECT a.vec_id, a.label, count(b.vec_id) AS "others",
    coalesce(sum(
        list_dot_product(a.vector, b.vector)
            / nullif(sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0)
    ), 0) / nullif(count(b.vec_id), 0) AS mean_cosine
FROM vectors a LEFT JOIN vectors b ON a.label = b.label AND a.vec_id <> b.vec_id
GROUP BY a.vec_id, a.label
