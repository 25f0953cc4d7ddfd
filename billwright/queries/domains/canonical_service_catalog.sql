-- uses: valid_plans
SELECT
    plan_key, plan_id, plan_name, contract_months::BIGINT AS contract_months,
    monthly_fee AS base_monthly_charge,
    'Calls & Text' AS feature_1_label, calls_texts AS feature_1_value,
    'Data Limit (GB)' AS feature_2_label, data_limit_gb AS feature_2_value,
    overage_per_mb AS overage_rate, roam_data_per_mb AS premium_rate_1,
    intl_call_per_min AS premium_rate_2
FROM valid_plans
