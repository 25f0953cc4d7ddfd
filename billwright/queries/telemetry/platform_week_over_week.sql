-- uses: operational_kpis
SELECT
    IF(kpi_date >= '2025-06-24', 'this_week', 'last_week') AS week_name,
    sum(compute_units)::DECIMAL(28, 6) AS compute_units,
    sum(estimated_cost_usd)::DECIMAL(28, 8) AS estimated_cost_usd,
    sum(bi_query_count)::BIGINT AS bi_query_count,
    avg(avg_bi_latency_ms) AS avg_bi_latency_ms
FROM operational_kpis
WHERE kpi_date >= '2025-06-17'
GROUP BY 1
