-- uses: verified_calls
SELECT
    s.call_id AS command_id, s.logged_at AS staged_at, s.action, s.target_id, s.customer_id,
    s.reason,
    CASE d.tool_name WHEN 'confirm' THEN 'CONFIRMED' WHEN 'cancel' THEN 'CANCELLED'
         WHEN 'stage' THEN 'REPLACED' ELSE 'UNCONFIRMED' END AS outcome,
    d.call_id AS decided_call_id, d.logged_at AS decided_at,
    CASE WHEN d.tool_name = 'confirm' THEN d.envelope ->> 'user_email' END AS user_email
FROM verified_calls s
LEFT JOIN (
    FROM verified_calls
    WHERE tool_name IN ('stage', 'cancel') OR tool_name = 'confirm' AND status = 'valid'
) d ON d.token = s.token
    AND (d.logged_at, d.call_id) > (s.logged_at, s.call_id)
    AND d.logged_at <= s.logged_at + INTERVAL 600 SECONDS
WHERE s.tool_name = 'stage' AND s.token IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.call_id ORDER BY d.logged_at, d.call_id) = 1
