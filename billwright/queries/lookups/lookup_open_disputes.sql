-- uses: open_disputes, lookup_requests
SELECT
    request_key,
    row_number() OVER (
        PARTITION BY request_key
        ORDER BY created_at DESC, dispute_id, customer_id, dispute_type, status, description,
            disputed_amount_usd, anomaly_id
    )::INT AS row_rank,
    dispute_id, customer_id, dispute_type, status, description,
    disputed_amount_usd::DECIMAL(18, 2) AS disputed_amount_usd, created_at, anomaly_id
FROM (SELECT *, unnest([customer_id::VARCHAR, 'ALL']) AS request_key FROM open_disputes)
JOIN lookup_requests USING (request_key)
WHERE tool_name = 'open_disputes'
QUALIFY row_rank <= 50
