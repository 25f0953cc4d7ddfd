-- uses: valid_plans, load_customers
SELECT plan_key, plan_name, count(customer_id) AS customer_count
FROM valid_plans LEFT JOIN load_customers ON plan = plan_key
GROUP BY ALL
