-- uses: detect_anomalies
SELECT anomaly_type, count(*) AS anomaly_count FROM detect_anomalies GROUP BY anomaly_type
