-- uses: load_customers, valid_plans
-- Running charges twice over: counting all events, and only those that came in time.
WITH summed AS (
    SELECT
        closes, customer_id, strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m') AS event_month,
        device_id, plan,
        coalesce(sum(bytes_transferred) FILTER (event_type = 'data_local'), 0) / 1048576
            AS data_local_mb,
        coalesce(sum(bytes_transferred) FILTER (event_type = 'data_roaming'), 0) / 1048576
            AS data_roaming_mb,
        coalesce(sum(ceil(minutes)) FILTER (event_type = 'call_mins_roaming'), 0)::BIGINT
            AS call_mins_roaming,
        coalesce(sum(ceil(minutes)) FILTER (event_type = 'call_mins_international'), 0)::BIGINT
            AS call_mins_international,
        count(*) FILTER (event_type = 'texts_roaming') AS texts_roaming,
        count(*) FILTER (event_type = 'texts_international') AS texts_international,
        max(event_ts) AS last_event_ts,
        count(*) AS record_count,
        max(received_at) AS last_received_at
    FROM usage_events
    JOIN load_customers USING (device_id)
    JOIN (VALUES (false), (true)) AS policies(closes)
        ON NOT closes OR received_at AT TIME ZONE 'UTC'
            <= date_trunc('month', event_ts AT TIME ZONE 'UTC') + INTERVAL '1 month 48 hours'
    GROUP BY ALL
)
SELECT
    customer_id, event_month, device_id, plan_name,
    summed.* EXCLUDE (customer_id, event_month, device_id, plan),
    greatest((data_local_mb - allowance_mb) * overage_per_mb, 0) AS estimated_overage_charge,
    data_roaming_mb * roam_data_per_mb + call_mins_roaming * roam_call_per_min::DOUBLE
        AS estimated_roaming_charge,
    call_mins_international * intl_call_per_min::DOUBLE AS estimated_intl_charge,
    monthly_fee + estimated_overage_charge + estimated_roaming_charge + estimated_intl_charge
        AS estimated_total_charge
FROM summed LEFT JOIN valid_plans ON plan = plan_key
