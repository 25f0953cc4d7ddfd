-- uses: revenue_attribution, lookup_requests
SELECT
    customer_id, event_month, billed_total_usd, erp_recognized_revenue_usd,
    erp_collected_revenue_usd, erp_overdue_revenue_usd, revenue_variance_usd, revenue_variance_pct,
    row_number() OVER (PARTITION BY customer_id ORDER BY event_month DESC)::INT AS row_rank
FROM revenue_attribution JOIN lookup_requests ON tool_name = 'attribution' AND id = customer_id
