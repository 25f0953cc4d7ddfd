-- uses: revenue_attribution
SELECT
    event_month, count(*) AS invoice_count, count(*) FILTER (erp_matched) AS matched_count,
    sum(billed_total_usd)::DECIMAL(28, 2) AS billed_usd,
    sum(erp_recognized_revenue_usd)::DECIMAL(28, 2) AS recognized_usd,
    (billed_usd - recognized_usd)::DECIMAL(28, 2) AS difference_usd
FROM revenue_attribution
WHERE event_month BETWEEN '2025-04' AND '2025-06'
GROUP BY event_month
