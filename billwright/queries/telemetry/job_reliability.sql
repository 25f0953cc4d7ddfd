-- uses: runs_seen_by_loads
-- The percentile is exact here. The query's sketch equals it up to some thousand runs per job.
SELECT
    job_id, job_name, count(*) AS run_count,
    count(*) FILTER (result_state = 'SUCCESS') AS success_count,
    count(*) FILTER (result_state IN ('FAILED', 'TIMED_OUT')) AS failure_count,
    ((2000 * success_count + run_count) // (2 * run_count) * 0.1)::DECIMAL(4, 1)
        AS success_rate_pct,
    avg(run_duration_minutes) AS avg_duration_minutes,
    quantile_disc(run_duration_minutes, 0.95) AS p95_duration_minutes,
    max(end_time) AS last_run_ts,
    last(result_state ORDER BY start_time, run_id) AS last_run_state,
    job_name IN ('billing_anomaly_scan', 'billing_assistant') AS is_billing_job
FROM runs_seen_by_loads
WHERE load_date = '2025-06-30'
GROUP BY job_id, job_name
