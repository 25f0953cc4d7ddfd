-- uses: load_customers
WITH months AS (
    SELECT
        strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS received_month,
        count(*) AS checked_rows, count(device_id) AS with_device, count(customer_id) AS kept_rows
    FROM usage_events LEFT JOIN load_customers USING (device_id)
    GROUP BY ALL
)
SELECT
    received_month, unnest(['device_present', 'customer_known']) AS rule_name, checked_rows,
    checked_rows - unnest([with_device, kept_rows]) AS failed_rows, kept_rows
FROM months
