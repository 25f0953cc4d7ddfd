-- uses: usage_under_every_plan
WITH costs AS (
    SELECT
        customer_id, own_plan_key, plan_key, plan_name, count(*) AS months_rated,
        sum(total_charges)::DECIMAL(28, 2) AS cost
    FROM usage_under_every_plan
    WHERE event_month BETWEEN '2025-01' AND '2025-06'
    GROUP BY ALL
)
SELECT
    customer_id, own.months_rated, own.plan_key AS current_plan_key, own.cost AS current_cost,
    best.plan_key AS best_plan_key, best.plan_name AS best_plan_name, best.cost AS best_cost,
    (own.cost - best.cost)::DECIMAL(28, 2) AS saving
FROM costs own JOIN costs best USING (customer_id)
WHERE own.plan_key = own.own_plan_key
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY best.cost, best.plan_key) = 1
