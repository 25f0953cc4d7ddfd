-- uses: monthly_invoices, detect_anomalies
SELECT
    event_month[:4] || '-Q' || ((event_month[6:]::INT + 2) // 3) AS event_quarter,
    count(*) AS flagged_invoices,
    count(DISTINCT customer_id) AS customer_count,
    sum(total_charges)::DECIMAL(28, 2) AS exposure_usd
FROM monthly_invoices SEMI JOIN detect_anomalies USING (customer_id, event_month)
GROUP BY ALL
