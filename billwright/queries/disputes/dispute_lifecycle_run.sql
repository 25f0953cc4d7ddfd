-- uses: runnable_commands
WITH RECURSIVE delivered AS (
    SELECT
        *,
        1 + (decided_at >= '2025-06-05 18:00:00+00')::INT
            + (decided_at >= '2025-06-15 18:00:00+00')::INT AS run
    FROM runnable_commands
), status_changes AS (
    SELECT * FROM delivered WHERE action = 'update_dispute_status' AND names_status
), last_changes AS (
    SELECT * FROM status_changes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY target_id, run ORDER BY decided_at DESC, decided_call_id DESC
    )
), entering AS (
    SELECT
        dispute_id AS given_dispute_id, NULL::BIGINT AS command_id, customer_id, status, created_at,
        updated_at, 0 AS runs_done, 0 AS escalated
    FROM disputes
    UNION ALL
    SELECT NULL, command_id, customer_id, 'OPEN', decided_at, decided_at, run - 1, 0
    FROM delivered
    WHERE action = 'create_dispute' AND customer_id IS NOT NULL
), states AS (
    SELECT * FROM entering
    UNION ALL
    SELECT
        given_dispute_id, command_id, customer_id, IF(overdue, 'ESCALATED', commanded), created_at,
        IF(overdue, run_time, coalesce(decided_at, updated_at)), runs_done + 1,
        escalated + overdue::INT
    FROM (
        SELECT
            states.*, decided_at, coalesce(reason, status) AS commanded,
            TIMESTAMPTZ '2025-06-10 18:00:00+00' + to_hours(240 * runs_done) AS run_time,
            commanded IN ('OPEN', 'UNDER_REVIEW') AND created_at < run_time - to_hours(120)
                AS overdue
        FROM states LEFT JOIN last_changes ON target_id = given_dispute_id AND run = runs_done + 1
        WHERE runs_done < 3
    )
)
SELECT
    * EXCLUDE (runs_done, escalated),
    (SELECT count(*) FROM status_changes WHERE target_id = given_dispute_id) AS status_commands,
    sum(escalated) OVER (PARTITION BY given_dispute_id, command_id)::BIGINT AS escalations
FROM states
WHERE runs_done = 3
