-- uses: stream_running_charges, monthly_invoices
WITH estimated AS (
    SELECT event_month, count(estimated_total_charge) AS n, fsum(estimated_total_charge) AS usd
    FROM stream_running_charges GROUP BY ALL
), billed AS (
    SELECT event_month, count(*) AS n, sum(total_charges) AS usd FROM monthly_invoices GROUP BY ALL
)
SELECT
    event_month,
    coalesce(estimated.n, 0) AS estimated_customers, coalesce(estimated.usd, 0) AS estimated_usd,
    coalesce(billed.n, 0) AS billed_customers,
    coalesce(billed.usd, 0)::DECIMAL(28, 2) AS billed_usd,
    billed_usd - estimated_usd AS gap_usd
FROM estimated FULL JOIN billed USING (event_month)
WHERE event_month BETWEEN '2025-04' AND '2025-06'
