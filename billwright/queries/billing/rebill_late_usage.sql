-- uses: monthly_invoices, earlier_invoices
SELECT
    customer_id, event_month, earlier.total_charges AS previous_total, final.total_charges,
    CASE WHEN previous_total IS NULL THEN 'NEW'
         WHEN previous_total = final.total_charges THEN 'UNCHANGED'
         ELSE 'CHANGED' END AS change_kind
FROM monthly_invoices final
LEFT JOIN (FROM earlier_invoices WHERE cutoff = '2025-04-01') earlier
    USING (customer_id, event_month)
