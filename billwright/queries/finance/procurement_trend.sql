-- uses: procurement_monthly
WITH series AS (
    SELECT
        cost_category, event_month, sum(total_cost_usd)::DECIMAL(28, 2) AS cost_usd,
        sum(sum(total_cost_usd)) OVER (PARTITION BY cost_category) AS category_cost
    FROM procurement_monthly
    WHERE event_month IS NOT NULL AND cost_category IS NOT NULL AND total_cost_usd IS NOT NULL
    GROUP BY cost_category, event_month
)
SELECT
    cost_category, event_month,
    dense_rank() OVER (ORDER BY category_cost DESC, cost_category)::INT AS category_rank,
    cost_usd,
    (cost_usd - lag(cost_usd) OVER (PARTITION BY cost_category ORDER BY event_month))
        ::DECIMAL(28, 2) AS change_usd
FROM series
QUALIFY category_rank <= 3
