-- uses: keyword_ranks
SELECT
    item_id AS query_id, arg_min(doc_id, hit_rank) AS doc_id,
    coalesce(string_agg(documents.text, chr(10) ORDER BY hit_rank), '') AS answer
FROM benchmark
LEFT JOIN keyword_ranks ON query_id = item_id AND hit_rank <= 3
LEFT JOIN documents USING (doc_id)
GROUP BY item_id
