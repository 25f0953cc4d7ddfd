-- uses: invoice_analytics
SELECT
    customer_id, event_month, plan_name, monthly_charges, data_charges_outside_allowance,
    roaming_data_charges, roaming_call_charges, roaming_text_charges, international_call_charges,
    international_text_charges, total_charges
FROM invoice_analytics
