-- A record is inserted by the first of the two loads whose window holds its date.
SELECT DISTINCT
    record_id, tenant_id, (usage_start_time AT TIME ZONE 'UTC')::DATE AS usage_date,
    usage_start_time, usage_end_time, sku_name, usage_quantity, usage_unit, billing_origin_product,
    usage_metadata.job_id, usage_metadata.cluster_id, usage_metadata.endpoint_name,
    usage_metadata.warehouse_id, usage_type,
    IF(usage_date <= '2025-06-15', DATE '2025-06-15', DATE '2025-06-30') AS load_date
FROM compute_usage
WHERE usage_date BETWEEN '2025-05-16' AND '2025-06-30'
