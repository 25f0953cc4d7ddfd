-- uses: monthly_usage, customer_pricing, valid_plans
-- Each month of usage rated under each valid plan. The invoice is the row of the customer's own.
SELECT
    c.customer_id, c.plan_key AS own_plan_key, c.contract_start_dt, u.*, p.*,
    p.monthly_fee AS monthly_charges,
    IF(data_local_mb > p.allowance_mb,
        round((data_local_mb::DECIMAL(28, 3) - p.allowance_mb) * overage_per_mb, 2),
        0)::DECIMAL(18, 2) AS data_charges_outside_allowance,
    IF(data_roaming_mb > 0, round(data_roaming_mb::DECIMAL(28, 3) * roam_data_per_mb, 2), 0)
        ::DECIMAL(18, 2) AS roaming_data_charges,
    IF(call_mins_roaming > 0, round(call_mins_roaming * roam_call_per_min, 2), 0)
        ::DECIMAL(18, 2) AS roaming_call_charges,
    round(texts_roaming * roam_text, 2)::DECIMAL(18, 2) AS roaming_text_charges,
    IF(call_mins_international > 0, round(call_mins_international * intl_call_per_min, 2), 0)
        ::DECIMAL(18, 2) AS international_call_charges,
    round(texts_international * intl_text, 2)::DECIMAL(18, 2) AS international_text_charges,
    (p.monthly_fee + data_charges_outside_allowance + roaming_data_charges + roaming_call_charges
        + roaming_text_charges + international_call_charges + international_text_charges)
        ::DECIMAL(18, 2) AS total_charges
FROM monthly_usage u JOIN customer_pricing c USING (device_id), valid_plans p
