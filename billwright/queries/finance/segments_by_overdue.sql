-- uses: revenue_attribution
SELECT
    erp_segment,
    sum(erp_overdue_revenue_usd)::DECIMAL(28, 2) AS overdue_usd,
    sum(erp_recognized_revenue_usd)::DECIMAL(28, 2) AS recognized_usd,
    CASE WHEN recognized_usd > 0 THEN (overdue_usd * 10000) / (recognized_usd * 100) END
        AS overdue_pct,
    CASE WHEN recognized_usd > 0 THEN rank() OVER (ORDER BY overdue_pct DESC NULLS LAST) END::INT
        AS segment_rank
FROM revenue_attribution
GROUP BY erp_segment
