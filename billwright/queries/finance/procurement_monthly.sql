-- Approved purchase orders, repeated rows included.
SELECT
    cost_month AS event_month, cost_category, cost_type,
    sum(cost_usd)::DECIMAL(28, 2) AS total_cost_usd,
    count(po_number) AS po_count,
    count(DISTINCT vendor_name) AS vendor_count
FROM procurement_costs
WHERE approval_status = 'APPROVED'
GROUP BY ALL
