-- uses: revenue_attribution, acknowledge_anomalies, runnable_commands, monthly_cost
WITH unreviewed AS (
    SELECT customer_id, event_month, count(*) FILTER (total_charges > 200) AS critical
    FROM acknowledge_anomalies
    WHERE acknowledged_at IS NULL
    GROUP BY ALL
), updates AS (
    SELECT target_id AS dispute_id, last(reason ORDER BY decided_at, decided_call_id) AS new_status
    FROM runnable_commands
    WHERE action = 'update_dispute_status' AND names_status
    GROUP BY target_id
), contested AS (
    SELECT DISTINCT customer_id, event_month, true AS disputed
    FROM disputes LEFT JOIN updates USING (dispute_id)
    WHERE coalesce(new_status, status) NOT IN ('RESOLVED_CREDIT', 'RESOLVED_NO_ACTION', 'CLOSED')
), risks AS (
    SELECT
        event_month, billed_total_usd AS usd, critical, critical IS NOT NULL AS flagged, disputed,
        erp_recognized_revenue_usd BETWEEN 0.01 AND 10 * abs(revenue_variance_usd) AS mismatched,
        erp_overdue_revenue_usd > 0 AS overdue,
        flagged OR disputed OR mismatched OR overdue AS at_risk
    FROM revenue_attribution
    LEFT JOIN unreviewed USING (customer_id, event_month)
    LEFT JOIN contested USING (customer_id, event_month)
)
SELECT
    event_month, count(*) AS invoice_count, sum(usd)::DECIMAL(28, 2) AS billed_usd,
    sum(IF(flagged, usd, 0))::DECIMAL(28, 2) AS flagged_usd,
    sum(IF(disputed, usd, 0))::DECIMAL(28, 2) AS disputed_usd,
    sum(IF(mismatched, usd, 0))::DECIMAL(28, 2) AS mismatched_usd,
    sum(IF(overdue, usd, 0))::DECIMAL(28, 2) AS overdue_usd,
    count(*) FILTER (at_risk) AS at_risk_count,
    sum(IF(at_risk, usd, 0))::DECIMAL(28, 2) AS at_risk_usd,
    coalesce(sum(critical), 0)::BIGINT AS critical_anomalies,
    CASE WHEN billed_usd > 0 THEN (cost_usd * 10000) / (billed_usd * 100) END AS opex_ratio_pct
FROM risks LEFT JOIN monthly_cost USING (event_month)
GROUP BY event_month, cost_usd
