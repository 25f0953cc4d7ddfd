-- uses: invoice_lines, detect_anomalies
WITH compared AS (
    SELECT
        *, count(*) OVER w AS n, (sum(amount_usd) OVER w * 100)::HUGEINT AS sum_cents,
        (amount_usd::DECIMAL(28, 2) * 100)::HUGEINT * n - sum_cents AS gap
    FROM invoice_lines
    WINDOW w AS (PARTITION BY customer_id, charge_name)
)
SELECT
    customer_id, event_month, charge_name, amount_usd, sum_cents / (100 * n) AS mean_usd,
    (sign(gap) * ((2 * abs(gap) + n) // (2 * n)) * 0.01)::DECIMAL(18, 2) AS excess_usd,
    row_number() OVER (
        PARTITION BY customer_id, event_month ORDER BY excess_usd DESC, charge_name
    )::INT AS charge_rank
FROM compared SEMI JOIN detect_anomalies USING (customer_id, event_month)
