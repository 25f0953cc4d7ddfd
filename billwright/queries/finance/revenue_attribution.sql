-- uses: monthly_invoices, account_dimension, erp_monthly_revenue
SELECT
    customer_id, event_month, plan_name, account_type, erp_segment, credit_rating,
    total_charges AS billed_total_usd,
    monthly_charges AS billed_base_usd,
    (roaming_data_charges + roaming_call_charges + roaming_text_charges)::DECIMAL(18, 2)
        AS billed_roaming_usd,
    (international_call_charges + international_text_charges)::DECIMAL(18, 2) AS billed_intl_usd,
    ledger.customer_id IS NOT NULL AS erp_matched,
    coalesce(ledger.erp_recognized_revenue_usd, 0) AS erp_recognized_revenue_usd,
    coalesce(ledger.erp_collected_revenue_usd, 0) AS erp_collected_revenue_usd,
    coalesce(ledger.erp_overdue_revenue_usd, 0) AS erp_overdue_revenue_usd,
    IF(erp_matched, total_charges - ledger.erp_recognized_revenue_usd, 0)::DECIMAL(28, 2)
        AS revenue_variance_usd,
    CASE WHEN ledger.erp_recognized_revenue_usd > 0
        THEN (revenue_variance_usd * 10000) / (ledger.erp_recognized_revenue_usd * 100)
    END AS revenue_variance_pct
FROM monthly_invoices
JOIN account_dimension USING (customer_id)
LEFT JOIN erp_monthly_revenue ledger USING (customer_id, event_month)
