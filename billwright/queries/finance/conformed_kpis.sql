-- uses: revenue_attribution, account_dimension, monthly_cost
WITH months AS (
    SELECT
        event_month, sum(billed_total_usd) AS billed,
        [
            ('ARPU_MONTHLY', billed, count(*)),
            ('COLLECTION_RATE', 100 * sum(erp_collected_revenue_usd), billed),
            ('OPEX_RATIO', 100 * any_value(cost_usd), billed),
            ('ROAMING_REV_PCT', 100 * sum(billed_roaming_usd), billed),
            ('INTL_REV_PCT', 100 * sum(billed_intl_usd), billed),
            ('OVERDUE_AR_RATIO', 100 * sum(overdue_balance_usd), sum(ar_balance_usd))
        ] AS quotients
    FROM revenue_attribution
    JOIN account_dimension USING (customer_id)
    LEFT JOIN monthly_cost USING (event_month)
    GROUP BY event_month
)
SELECT
    event_month, quotient[1] AS kpi_code,
    CASE WHEN quotient[3] > 0 THEN (quotient[2] * 100) / (quotient[3] * 100) END AS kpi_value
FROM (SELECT event_month, unnest(quotients) AS quotient FROM months)
