-- uses: verified_calls, audit_asset_access, audit_persona_entitlements, write_audit_trail
-- uses: runnable_commands
WITH calls AS (
    SELECT
        call_id, logged_at, envelope ->> 'user_email' AS user_email,
        envelope ->> 'session_id' AS session_id,
        by_policy.decision <> 'ALLOW' OR by_persona.decision <> 'ALLOW' AS denied
    FROM verified_calls
    JOIN audit_asset_access by_policy USING (call_id)
    JOIN audit_persona_entitlements by_persona USING (call_id)
), writes AS (
    SELECT decided_call_id AS call_id, operation_id, result_status, denied AS staging_denied
    FROM write_audit_trail
    JOIN runnable_commands ON command_id = operation_id
    JOIN calls ON calls.call_id = operation_id
    WHERE result_status <> 'PENDING'
)
SELECT
    user_email, session_id, count(*) AS call_count, min(logged_at) AS first_call_at,
    max(logged_at) AS last_call_at, count(*) FILTER (denied) AS denied_calls,
    coalesce(list(operation_id ORDER BY operation_id) FILTER (operation_id IS NOT NULL), [])
        AS operation_ids,
    count(*) FILTER (result_status = 'SUCCESS') AS successful_writes,
    count(*) FILTER (result_status = 'FAILED') AS failed_writes,
    count(*) FILTER (result_status = 'SUCCESS' AND (denied OR staging_denied)) AS denied_writes
FROM calls LEFT JOIN writes USING (call_id)
GROUP BY user_email, session_id
