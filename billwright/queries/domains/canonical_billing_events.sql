-- uses: billable_usage
SELECT
    device_id::VARCHAR AS product_identifier, event_type AS event_category,
    coalesce(minutes, 0)::DOUBLE AS usage_quantity,
    coalesce(bytes_transferred, 0)::DOUBLE AS data_quantity,
    event_ts, contract_start_dt AS subscription_start
FROM billable_usage
