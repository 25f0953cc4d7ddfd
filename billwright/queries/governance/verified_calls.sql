-- Each call with the status of its envelope and, if that is valid, the envelope itself.
-- The key is the made-up one that the sample log is signed with.
WITH key AS (
    SELECT list_resize([unicode(c) FOR c IN string_split('invented-test-key', '')], 64, 0) AS bytes
), pads AS (
    SELECT
        unhex(array_to_string([printf('%02x', xor(b, 54)) FOR b IN bytes], '')) AS inner_pad,
        unhex(array_to_string([printf('%02x', xor(b, 92)) FOR b IN bytes], '')) AS outer_pad
    FROM key
), parsed AS (
    SELECT DISTINCT
        *, TRY_CAST(request_context AS JSON) AS doc,
        ['expires_at', 'issued_at', 'persona', 'request_id', 'session_id', 'user_email'] AS texts
    FROM assistant_calls
), shaped AS (
    SELECT
        *,
        list_sort([k FOR k IN json_keys(doc) IF k <> 'signature']) = texts || ['user_groups']
            AND [k FOR k IN json_keys(doc) IF json_type(doc, '/' || k) <> 'VARCHAR']
                = ['user_groups']
            AND json_type(doc, '/user_groups') = 'ARRAY'
            AND [t FOR t IN json_type(doc, '$.user_groups[*]') IF t <> 'VARCHAR'] = []
            AS well_formed,
        '{' || array_to_string(['"' || k || '": ' || to_json(doc ->> k) FOR k IN texts], ', ')
            || ', "user_groups": ['
            || coalesce(array_to_string(
                [to_json(g)::VARCHAR FOR g IN (doc ->> '$.user_groups[*]')], ', '
            ), '')
            || ']}' AS laid_out
    FROM parsed
), signed AS (
    SELECT
        *,
        array_to_string([
            CASE WHEN unicode(c) < 127 THEN c
                 WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                 ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
            END FOR c IN string_split(laid_out, '')
        ], '') AS signed_text
    FROM shaped
)
SELECT
    call_id, logged_at, tool_name, persona, catalog_name, schema_name, table_name, token, action,
    target_id, customer_id, reason,
    CASE WHEN coalesce(request_context, '') = '' THEN 'missing'
         WHEN well_formed IS NOT TRUE THEN 'malformed'
         WHEN (doc ->> 'signature') IS DISTINCT FROM
             sha256(outer_pad || unhex(sha256(inner_pad || encode(signed_text))))
             THEN 'bad_signature'
         WHEN regexp_matches(doc ->> 'expires_at', 'T.*(Z|[+-]\d\d:\d\d)$')
             AND logged_at <= TRY_CAST(doc ->> 'expires_at' AS TIMESTAMPTZ) THEN 'valid'
         ELSE 'expired' END AS status,
    CASE WHEN status = 'valid' THEN doc END AS envelope
FROM signed, pads
