-- Each run as each of the two loads sees it: its last slice in that load's window.
WITH jobs AS (
    SELECT job_id, job_name, creator_user_name
    FROM job_runs
    WHERE job_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY period_start_time DESC, run_id DESC) = 1
)
SELECT
    run_id, tenant_id, job_id, jobs.job_name, jobs.creator_user_name, run_name, run_type,
    trigger_type, period_start_time AS start_time, period_end_time AS end_time, result_state,
    run_duration_seconds / 60 AS run_duration_minutes, load_date
FROM job_runs
LEFT JOIN jobs USING (job_id)
JOIN (VALUES (DATE '2025-06-15'), (DATE '2025-06-30')) AS loads(load_date)
    ON (period_start_time AT TIME ZONE 'UTC')::DATE BETWEEN load_date - 30 AND load_date
QUALIFY row_number() OVER (PARTITION BY load_date, run_id ORDER BY period_start_time DESC) = 1
