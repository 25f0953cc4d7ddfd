-- uses: runnable_commands
WITH updates AS (
    SELECT target_id AS dispute_id, reason, decided_at
    FROM runnable_commands
    WHERE action = 'update_dispute_status' AND names_status
    QUALIFY 1 = row_number() OVER (
        PARTITION BY target_id ORDER BY decided_at DESC, decided_call_id DESC
    )
)
SELECT
    dispute_id, NULL::BIGINT AS command_id, customer_id, dispute_type,
    coalesce(reason, status) AS status, description,
    disputed_amount_usd::DECIMAL(18, 2) AS disputed_amount_usd, created_by, created_at,
    coalesce(decided_at, updated_at) AS updated_at
FROM disputes LEFT JOIN updates USING (dispute_id)
UNION ALL
SELECT
    'DSP-' || sha256(command_id || '@' || epoch_us(staged_at))[:32], command_id, customer_id,
    'AGENT_CREATED', 'OPEN', coalesce(reason, ''), NULL, 'agent', decided_at, decided_at
FROM runnable_commands
WHERE action = 'create_dispute' AND customer_id IS NOT NULL
