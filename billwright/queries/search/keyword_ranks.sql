-- Every entry that shares a term with a question, with its BM25 score and its rank.
WITH entries AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+') AS terms
    FROM documents
    WHERE text IS NOT NULL
), corpus AS (
    SELECT count(*) AS n, avg(len(terms)) AS mean_length FROM entries
), postings AS (
    SELECT doc_id, length, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, len(terms) AS length, unnest(terms) AS term FROM entries)
    GROUP BY doc_id, length, term
), asked AS (
    SELECT DISTINCT
        item_id AS query_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS term
    FROM benchmark
)
SELECT
    query_id, doc_id,
    sum(
        ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
        / (tf + 1.2 * (0.25 + 0.75 * length / mean_length))
    ) AS score,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id)::INT AS hit_rank
FROM asked JOIN postings USING (term), corpus
GROUP BY query_id, doc_id
