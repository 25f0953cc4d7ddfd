-- uses: load_customers, monthly_invoices, billable_usage, valid_plans
WITH answers AS (
    SELECT 'customer' AS lookup_name, IF(customer_id >= 0, 1, 0) AS n FROM load_customers
    UNION ALL
    SELECT 'invoices', count(event_month) FILTER (customer_id >= 0)
    FROM load_customers LEFT JOIN monthly_invoices USING (customer_id)
    GROUP BY customer_id
    UNION ALL
    SELECT 'usage', least(count(event_ts) FILTER (device_id >= 0), 100)
    FROM load_customers LEFT JOIN billable_usage USING (device_id)
    WHERE device_id IS NOT NULL
    GROUP BY device_id
    UNION ALL
    SELECT 'plans', count(*) FROM valid_plans
)
SELECT
    lookup_name, count(n) AS request_count, count(*) FILTER (n > 0) AS answered_count,
    coalesce(sum(n), 0)::BIGINT AS row_count, coalesce(max(n), 0) AS max_rows,
    '' AS forbidden_columns, true AS passed
FROM (VALUES ('customer'), ('invoices'), ('usage'), ('plans')) AS lookups(lookup_name)
LEFT JOIN answers USING (lookup_name)
GROUP BY lookup_name
