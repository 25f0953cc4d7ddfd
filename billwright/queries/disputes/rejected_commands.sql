-- uses: runnable_commands, detect_anomalies
WITH judged AS (
    SELECT
        command_id, action, target_id, decided_at,
        CASE action
            WHEN 'acknowledge_anomaly' THEN IF(
                target_id IN (SELECT anomaly_id FROM detect_anomalies),
                NULL, 'the target does not exist'
            )
            WHEN 'create_dispute'
                THEN IF(customer_id IS NULL, 'the customer id is not a number', NULL)
            WHEN 'update_dispute_status' THEN IF(
                target_id IN (SELECT dispute_id FROM disputes),
                IF(names_status, NULL, 'the status is not allowed'), 'the target does not exist'
            )
            ELSE 'the action is unknown'
        END AS error_detail
    FROM runnable_commands
)
SELECT * FROM judged WHERE error_detail IS NOT NULL
