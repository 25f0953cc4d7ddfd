-- The embeddings with 64 finite components that are not all zero.
SELECT vec_id, label, embedding::DOUBLE[] AS embedding
FROM embeddings
WHERE len(embedding) = 64
    AND len([x FOR x IN embedding IF isfinite(x)]) = 64
    AND len([x FOR x IN embedding IF x <> 0]) > 0
