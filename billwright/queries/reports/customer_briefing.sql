-- uses: account_dimension, valid_plans, monthly_invoices
-- uses: acknowledge_anomalies, apply_dispute_commands
WITH bills AS (
    SELECT
        customer_id, max(event_month) AS latest_month,
        arg_max(total_charges, event_month) AS latest_total
    FROM monthly_invoices
    GROUP BY customer_id
), unreviewed AS (
    SELECT customer_id, count(*) AS n
    FROM acknowledge_anomalies
    WHERE acknowledged_at IS NULL
    GROUP BY customer_id
), contested AS (
    SELECT customer_id, count(*) AS n, sum(disputed_amount_usd) AS usd
    FROM apply_dispute_commands
    WHERE status NOT IN ('RESOLVED_CREDIT', 'RESOLVED_NO_ACTION', 'CLOSED')
    GROUP BY customer_id
)
SELECT
    customer_id, plan_name, account_status, overdue_balance_usd, latest_month, latest_total,
    coalesce(unreviewed.n, 0) AS unacknowledged_anomalies,
    coalesce(contested.n, 0) AS open_disputes,
    coalesce(contested.usd, 0)::DECIMAL(28, 2) AS open_disputed_usd
FROM account_dimension
LEFT JOIN valid_plans ON plan = plan_key
LEFT JOIN bills USING (customer_id)
LEFT JOIN unreviewed USING (customer_id)
LEFT JOIN contested USING (customer_id)
