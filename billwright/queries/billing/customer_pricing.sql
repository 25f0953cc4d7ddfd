-- uses: load_customers, valid_plans
SELECT device_id, customer_id, plan_key, contract_start_dt, plan_name, monthly_fee, allowance_mb
FROM load_customers JOIN valid_plans ON plan = plan_key
