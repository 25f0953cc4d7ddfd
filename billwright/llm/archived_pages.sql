WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           payload_bytes >= 100 AND row_number() OVER copies > 1 AS repeated,
           first_value(page_id) OVER copies AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
       IF(repeated, 'revisit', 'response') AS record_type,
       IF(repeated, first_id, NULL) AS refers_to
FROM payloads
