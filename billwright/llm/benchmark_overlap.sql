WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
words AS (
    SELECT line, is_item, id, least(len(words), 10) AS width,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
ahead AS (
    SELECT *, list(word) OVER onward AS ten
    FROM words
    WINDOW onward AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
windows AS (SELECT * FROM ahead WHERE is_item AND len(ten) = width),
hits AS (
    SELECT d.line, d.place, w.width, w.id AS item_id, w.line AS item, d.place - w.place AS diagonal
    FROM (SELECT line, place, ten[:n] AS ten FROM ahead, (SELECT DISTINCT width AS n FROM windows)
          WHERE NOT is_item AND len(ten) >= n) d
    JOIN windows w USING (ten)
),
runs AS (
    SELECT line, count(*) + width - 1 AS length
    FROM (SELECT *, place - row_number() OVER along AS run
          FROM hits WINDOW along AS (PARTITION BY line, item, diagonal ORDER BY place))
    GROUP BY line, item, diagonal, run, width
),
found AS (
    SELECT line, count(DISTINCT covered) AS n_hit, count(DISTINCT [item_id]) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (SELECT line, item_id, unnest(range(place, place + width)) AS covered FROM hits)
    GROUP BY line
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated,
       coalesce((SELECT max(length) FROM runs WHERE runs.line = texts.line), 0) AS longest_match
FROM texts LEFT JOIN found USING (line)
WHERE NOT is_item
