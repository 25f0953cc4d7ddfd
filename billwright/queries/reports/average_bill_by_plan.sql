-- uses: monthly_invoices
SELECT
    IF(grouping(plan_name) = 1, 'all', 'plan') AS row_scope,
    coalesce(plan_name, 'ALL') AS plan_name,
    count(*) AS invoice_count,
    (sum(total_charges) * 100) / (count(*) * 100) AS avg_total
FROM monthly_invoices
GROUP BY ROLLUP (plan_name)
