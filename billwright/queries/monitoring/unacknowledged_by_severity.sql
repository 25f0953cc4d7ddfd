-- uses: acknowledge_anomalies
SELECT
    CASE WHEN total_charges > 200 THEN 'CRITICAL' WHEN total_charges > 100 THEN 'HIGH'
         ELSE 'MEDIUM' END AS severity,
    count(*) AS anomaly_count,
    count(DISTINCT customer_id) AS customer_count
FROM acknowledge_anomalies
WHERE acknowledged_at IS NULL
GROUP BY ALL
