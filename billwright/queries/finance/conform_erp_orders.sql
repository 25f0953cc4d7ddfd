-- The last delivery of each order, with ties settled by its other columns.
SELECT * REPLACE (recognized_revenue_usd::DECIMAL(18, 2) AS recognized_revenue_usd)
FROM erp_orders
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id, order_month, erp_order_id
    ORDER BY ingested_at DESC, recognized_revenue_usd DESC NULLS LAST,
        collection_status DESC NULLS LAST, order_type DESC NULLS LAST,
        revenue_category DESC NULLS LAST
)
