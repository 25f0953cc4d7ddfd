-- uses: keyword_ranks, usable_vectors
WITH by_keywords AS (
    SELECT query_id, doc_id, hit_rank AS keyword_rank FROM keyword_ranks WHERE hit_rank <= 100
), by_vectors AS (
    SELECT
        q.vec_id AS query_id, d.vec_id AS doc_id,
        row_number() OVER (
            PARTITION BY q.vec_id
            ORDER BY round(list_cosine_similarity(q.embedding, d.embedding), 6) DESC, d.vec_id
        )::INT AS vector_rank
    FROM usable_vectors q, usable_vectors d
    WHERE q.vec_id IN (SELECT item_id FROM benchmark)
        AND d.vec_id IN (SELECT doc_id FROM documents WHERE text IS NOT NULL)
    QUALIFY vector_rank <= 100
), fused AS (
    SELECT
        *,
        coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS fused_score
    FROM by_keywords FULL JOIN by_vectors USING (query_id, doc_id)
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(fused_score, 9) DESC, doc_id)::INT
        AS hit_rank,
    doc_id, keyword_rank, vector_rank, fused_score
FROM fused
QUALIFY hit_rank <= 5
