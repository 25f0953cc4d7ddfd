-- uses: load_customers, valid_plans
-- The enriched log without its time of processing.
SELECT
    device_id, customer_id, strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m') AS event_month,
    event_type, minutes, bytes_transferred, event_ts, plan_name, monthly_fee, data_limit_gb,
    overage_per_mb, roam_data_per_mb, roam_call_per_min, intl_call_per_min
FROM usage_events JOIN load_customers USING (device_id) LEFT JOIN valid_plans ON plan = plan_key
