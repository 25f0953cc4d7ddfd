-- uses: invoice_lines
SELECT
    event_month, plan_name, charge_category,
    count(DISTINCT customer_id) AS billed_accounts,
    count(DISTINCT customer_id) FILTER (amount_usd > 0) AS charged_accounts
FROM invoice_lines
GROUP BY ALL
