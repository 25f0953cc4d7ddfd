-- uses: monthly_invoices
SELECT
    plan_name, count(*) AS invoice_count,
    (sum(roaming_data_charges) * 100) / (count(*) * 100) AS avg_roaming_data,
    rank() OVER (ORDER BY avg_roaming_data DESC)::INT AS plan_rank
FROM monthly_invoices
GROUP BY plan_name
