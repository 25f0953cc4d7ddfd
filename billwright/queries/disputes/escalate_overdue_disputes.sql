-- Each row is judged on its own values, also where ids repeat.
WITH judged AS (
    SELECT
        *, status IN ('OPEN', 'UNDER_REVIEW') AND created_at < '2025-06-25 18:00:00+00' AS escalated
    FROM disputes
)
SELECT
    dispute_id, customer_id, dispute_type, IF(escalated, 'ESCALATED', status) AS status,
    description, created_at,
    IF(escalated, TIMESTAMPTZ '2025-06-30 18:00:00+00', updated_at) AS updated_at, escalated
FROM judged
