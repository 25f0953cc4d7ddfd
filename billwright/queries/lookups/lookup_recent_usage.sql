-- uses: billable_usage, lookup_requests
SELECT
    device_id,
    row_number() OVER (
        PARTITION BY device_id ORDER BY event_ts DESC, event_type, minutes, bytes_transferred
    )::INT AS row_rank,
    billable_usage.* EXCLUDE (device_id)
FROM billable_usage JOIN lookup_requests ON tool_name = 'usage' AND id = device_id
QUALIFY row_rank <= 100
