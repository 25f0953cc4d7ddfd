-- uses: conform_erp_orders
SELECT
    customer_id, order_month AS event_month,
    sum(recognized_revenue_usd)::DECIMAL(28, 2) AS erp_recognized_revenue_usd,
    coalesce(sum(recognized_revenue_usd) FILTER (collection_status = 'COLLECTED'), 0)
        ::DECIMAL(28, 2) AS erp_collected_revenue_usd,
    coalesce(sum(recognized_revenue_usd) FILTER (collection_status = 'OVERDUE'), 0)
        ::DECIMAL(28, 2) AS erp_overdue_revenue_usd
FROM conform_erp_orders
WHERE customer_id IS NOT NULL AND order_month IS NOT NULL AND recognized_revenue_usd IS NOT NULL
GROUP BY ALL
