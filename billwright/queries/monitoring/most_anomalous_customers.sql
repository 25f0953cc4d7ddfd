-- uses: detect_anomalies
SELECT
    row_number() OVER (ORDER BY count(*) DESC, customer_id)::INT AS row_rank,
    customer_id, count(*) AS anomaly_count, count(DISTINCT event_month) AS flagged_months
FROM detect_anomalies
GROUP BY customer_id
QUALIFY row_rank <= 10
