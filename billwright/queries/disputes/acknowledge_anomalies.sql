-- uses: detect_anomalies, runnable_commands
SELECT
    anomaly_id, a.customer_id, event_month, anomaly_type, total_charges,
    CASE WHEN command_id IS NOT NULL THEN 'agent' END AS acknowledged_by,
    decided_at AS acknowledged_at,
    CASE WHEN command_id IS NOT NULL THEN coalesce(reason, '') END AS acknowledgement_reason
FROM detect_anomalies a
LEFT JOIN runnable_commands ON action = 'acknowledge_anomaly' AND target_id = anomaly_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY anomaly_id ORDER BY decided_at DESC, decided_call_id DESC
)
