-- uses: revenue_attribution, monthly_cost
SELECT
    event_month, account_type, erp_segment,
    count(*) AS customer_count,
    sum(billed_total_usd)::DECIMAL(28, 2) AS total_billed_usd,
    sum(erp_recognized_revenue_usd)::DECIMAL(28, 2) AS total_erp_revenue_usd,
    sum(erp_overdue_revenue_usd)::DECIMAL(28, 2) AS total_overdue_usd,
    (total_billed_usd * 100) / (customer_count * 100) AS arpu_usd,
    sum(billed_roaming_usd)::DECIMAL(28, 2) AS total_roaming_revenue_usd,
    sum(billed_intl_usd)::DECIMAL(28, 2) AS total_intl_revenue_usd,
    cost_usd AS total_opex_usd,
    CASE WHEN total_billed_usd > 0 THEN (cost_usd * 10000) / (total_billed_usd * 100) END
        AS opex_ratio_pct,
    CASE WHEN total_erp_revenue_usd > 0
        THEN (total_overdue_usd * 10000) / (total_erp_revenue_usd * 100)
    END AS overdue_ar_ratio_pct
FROM revenue_attribution LEFT JOIN monthly_cost USING (event_month)
GROUP BY event_month, account_type, erp_segment, cost_usd
