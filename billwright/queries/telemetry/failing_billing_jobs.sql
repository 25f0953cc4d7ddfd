-- uses: job_reliability
SELECT job_id, job_name, run_count, failure_count, success_rate_pct, last_run_state, last_run_ts
FROM job_reliability
WHERE is_billing_job AND failure_count > 0
