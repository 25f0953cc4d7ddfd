-- uses: invoice_analytics
SELECT
    contract_months, count(DISTINCT customer_id) AS customer_count, count(*) AS invoice_count,
    (sum(total_charges) * 100) / (count(*) * 100) AS avg_total
FROM invoice_analytics
GROUP BY contract_months
