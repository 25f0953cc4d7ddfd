-- uses: ingest_query_history
SELECT
    warehouse_id,
    date_trunc('hour', start_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_bucket,
    count(*) AS query_count,
    count(*) FILTER (execution_status <> 'FINISHED') AS failed_query_count,
    quantile_disc(total_duration_ms, 0.5) AS p50_duration_ms,
    quantile_disc(total_duration_ms, 0.95) AS p95_duration_ms,
    quantile_disc(total_duration_ms, 0.99) AS p99_duration_ms,
    sum(coalesce(total_duration_ms, 0))::BIGINT AS total_duration_ms_sum,
    sum(coalesce(waiting_at_capacity_ms, 0))::BIGINT AS total_queuing_ms,
    count(*) FILTER (client_application = 'bi_chat') AS bi_query_count,
    count(*) FILTER (client_application LIKE '%serving%') AS agent_query_count
FROM ingest_query_history
WHERE start_time >= '2025-05-31 00:00:00+00'
GROUP BY ALL
