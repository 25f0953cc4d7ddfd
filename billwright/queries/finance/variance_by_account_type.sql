-- uses: revenue_attribution
SELECT
    account_type, count(*) AS invoice_count,
    sum(billed_total_usd)::DECIMAL(28, 2) AS billed_usd,
    sum(erp_recognized_revenue_usd)::DECIMAL(28, 2) AS recognized_usd,
    sum(revenue_variance_usd)::DECIMAL(28, 2) AS variance_usd,
    count(*) FILTER (
        erp_recognized_revenue_usd > 0
        AND 10 * abs(revenue_variance_usd) >= erp_recognized_revenue_usd
    ) AS large_variance_count
FROM revenue_attribution
GROUP BY account_type
