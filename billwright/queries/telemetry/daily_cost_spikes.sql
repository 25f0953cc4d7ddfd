-- uses: daily_compute_cost
-- The change is rounded in whole millionths of a unit.
WITH days AS (
    SELECT
        DATE '2025-05-31' + offset_days::INT AS kpi_date,
        sum(compute_units)::DECIMAL(28, 6) AS compute_units,
        sum(estimated_cost_usd)::DECIMAL(28, 8) AS estimated_cost_usd
    FROM range(31) AS calendar(offset_days)
    LEFT JOIN daily_compute_cost ON usage_date = DATE '2025-05-31' + offset_days::INT
    GROUP BY ALL
), compared AS (
    SELECT
        *, sum((compute_units * 1000000)::HUGEINT) OVER w AS before,
        (compute_units * 1000000)::HUGEINT * count(compute_units) OVER w - before AS gap
    FROM days
    WINDOW w AS (ORDER BY kpi_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    kpi_date, compute_units, estimated_cost_usd,
    CASE WHEN before > 0 THEN sign(gap) * ((2000 * abs(gap) + before) // (2 * before)) * 0.1 END
        ::DECIMAL(28, 1) AS units_vs_prior_7d_pct,
    coalesce(units_vs_prior_7d_pct > 50, false) AS cost_anomaly_flag
FROM compared
