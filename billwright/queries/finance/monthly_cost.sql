-- uses: procurement_monthly
SELECT event_month, sum(total_cost_usd)::DECIMAL(28, 2) AS cost_usd
FROM procurement_monthly
GROUP BY event_month
