-- uses: verified_calls
SELECT
    call_id, status, envelope ->> 'user_email' AS user_email, envelope ->> 'persona' AS persona,
    envelope ->> 'request_id' AS request_id
FROM verified_calls
