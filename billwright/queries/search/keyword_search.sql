-- uses: keyword_ranks
SELECT query_id, hit_rank, doc_id, score FROM keyword_ranks WHERE hit_rank <= 5
