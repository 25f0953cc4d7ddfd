-- uses: daily_cost_spikes
SELECT
    count(compute_units) AS days_with_usage,
    sum(compute_units)::DECIMAL(28, 6) AS compute_units,
    sum(estimated_cost_usd)::DECIMAL(28, 8) AS estimated_cost_usd
FROM daily_cost_spikes
WHERE kpi_date >= '2025-06-24'
