-- uses: monthly_invoices
SELECT
    row_number() OVER (ORDER BY sum(total_charges) DESC, customer_id)::INT AS row_rank,
    customer_id, count(*) AS invoice_count, sum(total_charges)::DECIMAL(28, 2) AS billed_usd
FROM monthly_invoices
WHERE event_month BETWEEN '2025-04' AND '2025-06'
GROUP BY customer_id
QUALIFY row_rank <= 10
