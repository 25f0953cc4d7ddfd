-- uses: daily_cost_spikes, runs_seen_by_loads, job_reliability, warehouse_utilization
WITH detection AS (
    SELECT
        (start_time AT TIME ZONE 'UTC')::DATE AS kpi_date, true AS ran,
        last(result_state ORDER BY start_time, run_id) AS state
    FROM runs_seen_by_loads
    WHERE load_date = '2025-06-30' AND job_name LIKE '%anomaly%'
    GROUP BY 1
), hours AS (
    SELECT
        (hour_bucket AT TIME ZONE 'UTC')::DATE AS kpi_date,
        sum(bi_query_count)::BIGINT AS bi_queries,
        sum(total_queuing_ms) AS queued,
        greatest(sum(total_duration_ms_sum), 1) AS busy,
        avg(p50_duration_ms) FILTER (bi_query_count > 0) AS latency
    FROM warehouse_utilization
    GROUP BY 1
)
SELECT
    daily_cost_spikes.*,
    (SELECT avg(success_rate_pct) FROM job_reliability WHERE is_billing_job)
        AS billing_job_success_rate,
    coalesce(ran, false) AS anomaly_detection_ran,
    state AS anomaly_detection_state,
    bi_queries AS bi_query_count,
    (sign(queued) * ((20000 * abs(queued) + busy) // (2 * busy)) * 0.01)::DECIMAL(28, 2)
        AS queuing_pct,
    latency AS avg_bi_latency_ms
FROM daily_cost_spikes LEFT JOIN detection USING (kpi_date) LEFT JOIN hours USING (kpi_date)
