-- uses: runnable_commands, rejected_commands, verified_calls
SELECT
    'command-' || command_id || unnest([':intent', ':outcome']) AS audit_id,
    command_id AS operation_id,
    unnest(['PENDING', IF(error_detail IS NULL, 'SUCCESS', 'FAILED')]) AS result_status,
    c.action AS action_type,
    IF(c.action = 'acknowledge_anomaly', 'anomalies', 'disputes') AS target_table,
    c.target_id AS target_record_id, c.customer_id, c.decided_at AS executed_at,
    user_email AS initiating_user, envelope ->> 'persona' AS persona,
    envelope ->> 'session_id' AS session_id, envelope ->> 'request_id' AS request_id,
    'agent' AS executed_by, 'billing-agent-sp' AS executing_principal,
    user_email = 'UNKNOWN' AS identity_degraded
FROM runnable_commands c
LEFT JOIN rejected_commands USING (command_id)
JOIN verified_calls ON call_id = decided_call_id
WHERE c.action IN ('acknowledge_anomaly', 'create_dispute', 'update_dispute_status')
