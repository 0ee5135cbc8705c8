WITH items AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector, nullif(sqrt(list_dot_product(vector, vector)), 0) AS length
    FROM embeddings
    WHERE len(embedding) = 64 AND len([value FOR value IN embedding IF isfinite(value)]) = 64
), pairs AS (
    SELECT a.vec_id, b.vec_id AS other,
        coalesce(list_dot_product(a.vector, b.vector) / (a.length * b.length), 0) AS cosine
    FROM items AS a JOIN items AS b ON a.vec_id != b.vec_id
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY round(cosine, 9) DESC, other)::INTEGER AS rank,
    other, cosine
FROM pairs
QUALIFY rank <= 30
