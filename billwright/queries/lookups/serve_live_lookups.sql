-- uses: earlier_invoices, monthly_invoices, detect_anomalies, escalate_overdue_disputes
-- The earlier anomalies are found in whole cents, as in detect_anomalies; rule 0 is the total's.
WITH earlier_amounts AS (
    SELECT
        customer_id, unnest(range(4)) AS rule,
        (unnest([total_charges, roaming, international, overage]) * 100)::HUGEINT AS x
    FROM earlier_invoices
    WHERE cutoff = '2025-04-01'
), earlier_history AS (
    SELECT *, count(*) OVER w AS n, sum(x) OVER w AS s, sum(x * x) OVER w AS q
    FROM earlier_amounts
    WINDOW w AS (PARTITION BY customer_id, rule)
), facts AS (
    SELECT 'BEFORE' AS phase, customer_id, event_month, total_charges
    FROM earlier_invoices
    WHERE cutoff = '2025-04-01'
    UNION ALL BY NAME
    SELECT 'BEFORE' AS phase, customer_id, true AS anomaly
    FROM earlier_history
    WHERE IF(
        rule = 0,
        n * x > s AND (n * x - s) * (n * x - s) * (n - 1) > 4 * n * (n * q - s * s),
        s > 0 AND n * x > 3 * s
    )
    UNION ALL BY NAME SELECT 'BEFORE' AS phase, customer_id, status FROM disputes
    UNION ALL BY NAME
    SELECT 'AFTER' AS phase, customer_id, event_month, total_charges FROM monthly_invoices
    UNION ALL BY NAME SELECT 'AFTER' AS phase, customer_id, true AS anomaly FROM detect_anomalies
    UNION ALL BY NAME SELECT 'AFTER' AS phase, customer_id, status FROM escalate_overdue_disputes
)
SELECT
    phase, customer_id, count(event_month) AS invoice_count,
    coalesce(sum(total_charges), 0)::DECIMAL(28, 2) AS billed_usd,
    max(event_month) AS latest_month, count(anomaly) AS anomaly_count,
    count(status) AS dispute_count, count(*) FILTER (status = 'ESCALATED') AS escalated_count
FROM facts
GROUP BY phase, customer_id
