-- uses: detect_anomalies, lookup_requests
SELECT
    request_key,
    row_number() OVER (PARTITION BY request_key ORDER BY total_charges DESC, anomaly_id)::INT
        AS row_rank,
    anomaly_id, customer_id, event_month, plan_name, total_charges, anomaly_type, anomaly_detail,
    detected_at
FROM (SELECT *, unnest([customer_id::VARCHAR, 'ALL']) AS request_key FROM detect_anomalies)
JOIN lookup_requests USING (request_key)
WHERE tool_name = 'anomalies'
QUALIFY row_rank <= 50
