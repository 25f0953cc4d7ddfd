-- uses: ingest_compute_usage
SELECT
    usage_date, sku_name, usage_type, job_id, warehouse_id, endpoint_name,
    sum(usage_quantity)::DECIMAL(28, 6) AS compute_units,
    (compute_units * CASE sku_name
        WHEN 'BATCH_BASIC' THEN 0.13
        WHEN 'BATCH_FAST' THEN 0.27
        WHEN 'MODEL_HOSTING' THEN 0.09
        WHEN 'NOTEBOOK' THEN 0.44
        WHEN 'SQL_POOL' THEN IF(usage_date < '2025-06-16', 0.48, 0.52)
        ELSE 0.00
    END)::DECIMAL(28, 8) AS estimated_cost_usd
FROM ingest_compute_usage
WHERE usage_date >= '2025-05-31'
GROUP BY usage_date, sku_name, usage_type, job_id, warehouse_id, endpoint_name
