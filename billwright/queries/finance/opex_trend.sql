-- uses: monthly_invoices, monthly_cost
SELECT
    event_month, sum(total_charges)::DECIMAL(28, 2) AS billed_usd, cost_usd,
    CASE WHEN billed_usd > 0 THEN (cost_usd * 10000) / (billed_usd * 100) END AS opex_ratio_pct
FROM monthly_invoices LEFT JOIN monthly_cost USING (event_month)
WHERE event_month BETWEEN '2025-01' AND '2025-06'
GROUP BY event_month, cost_usd
