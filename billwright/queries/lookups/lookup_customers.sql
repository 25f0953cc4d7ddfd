-- uses: load_customers, lookup_requests
SELECT customer_id, device_id, plan, contract_start_dt
FROM load_customers JOIN lookup_requests ON tool_name = 'customer' AND id = customer_id
