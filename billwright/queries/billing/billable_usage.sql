-- uses: customer_pricing
SELECT device_id, event_type, minutes, bytes_transferred, event_ts, contract_start_dt
FROM usage_events JOIN customer_pricing USING (device_id)
WHERE event_ts AT TIME ZONE 'UTC' >= contract_start_dt
