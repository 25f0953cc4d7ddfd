-- uses: monthly_invoices
SELECT
    customer_id, count(*) AS high_months, max(total_charges) AS highest_total,
    first(event_month ORDER BY total_charges DESC, event_month) AS highest_month
FROM monthly_invoices
WHERE total_charges > 100
GROUP BY customer_id
