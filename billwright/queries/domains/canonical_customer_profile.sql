-- uses: load_customers
SELECT
    customer_id, customer_name, phone_number::VARCHAR AS account_identifier,
    device_id::VARCHAR AS product_identifier, plan AS plan_key,
    contract_start_dt AS subscription_start_date
FROM load_customers
