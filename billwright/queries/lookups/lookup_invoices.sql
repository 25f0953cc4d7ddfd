-- uses: monthly_invoices, lookup_requests
SELECT
    monthly_invoices.*,
    row_number() OVER (PARTITION BY customer_id ORDER BY event_month DESC)::INT AS row_rank
FROM monthly_invoices JOIN lookup_requests ON tool_name = 'invoices' AND id = customer_id
