-- Each distinct request per tool: a well-formed id, or the empty string, which has the key ALL.
SELECT DISTINCT
    tool_name,
    CASE WHEN regexp_full_match(input_id, '[0-9]+') THEN TRY_CAST(input_id AS BIGINT) END AS id,
    IF(input_id = '', 'ALL', id::VARCHAR) AS request_key
FROM assistant_calls
WHERE request_key IS NOT NULL
