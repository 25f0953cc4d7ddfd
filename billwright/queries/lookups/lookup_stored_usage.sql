-- uses: lookup_recent_usage
SELECT input_id, answers.* EXCLUDE (row_rank)
FROM (SELECT DISTINCT input_id FROM assistant_calls WHERE tool_name = 'usage')
JOIN lookup_recent_usage answers ON device_id = TRY_CAST(input_id AS BIGINT)
WHERE regexp_full_match(input_id, '[0-9]+')
