-- uses: ingest_query_history
SELECT
    warehouse_id, count(total_duration_ms) AS timed_count,
    quantile_disc(total_duration_ms, 0.5) AS p50_duration_ms,
    quantile_disc(total_duration_ms, 0.95) AS p95_duration_ms,
    quantile_disc(total_duration_ms, 0.99) AS p99_duration_ms,
    quantile_disc(total_duration_ms, 0.999) AS p999_duration_ms,
    max(total_duration_ms) AS max_duration_ms
FROM ingest_query_history
WHERE start_time >= '2025-05-31 00:00:00+00'
GROUP BY ALL
