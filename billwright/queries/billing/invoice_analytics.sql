-- uses: usage_under_every_plan
SELECT
    customer_id, event_month, plan_name, contract_start_dt, contract_months, monthly_charges,
    calls_texts, speed_mbps, data_limit_gb, data_local_mb, data_roaming_mb, call_mins_roaming,
    call_mins_international, texts_roaming, texts_international, data_charges_outside_allowance,
    roaming_data_charges, roaming_call_charges, roaming_text_charges, international_call_charges,
    international_text_charges, total_charges
FROM usage_under_every_plan
WHERE plan_key = own_plan_key
