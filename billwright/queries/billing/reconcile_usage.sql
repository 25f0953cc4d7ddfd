-- uses: load_customers, valid_plans
SELECT
    strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m') AS event_month,
    CASE WHEN listed IS NULL THEN 'UNKNOWN_DEVICE'
         WHEN customer_id IS NULL THEN 'CUSTOMER_DROPPED'
         WHEN plan_key IS NULL THEN 'NO_VALID_PLAN'
         WHEN contract_start_dt IS NULL THEN 'NO_CONTRACT_DATE'
         WHEN event_ts IS NULL THEN 'NO_EVENT_TIME'
         WHEN event_ts AT TIME ZONE 'UTC' < contract_start_dt THEN 'BEFORE_CONTRACT'
         ELSE 'BILLED' END AS disposition,
    count(*) AS event_count, count(DISTINCT device_id) AS device_count,
    coalesce(sum(minutes), 0)::DECIMAL(28, 2) AS total_minutes,
    coalesce(sum(bytes_transferred), 0)::DECIMAL(38, 0) AS total_bytes
FROM usage_events
LEFT JOIN (SELECT DISTINCT device_id, true AS listed FROM subscribers) USING (device_id)
LEFT JOIN load_customers USING (device_id)
LEFT JOIN valid_plans ON plan = plan_key
GROUP BY 1, 2
