-- The plans whose data limit is UNLIMITED or one to nine digits.
SELECT *, CASE WHEN data_limit_gb <> 'UNLIMITED' THEN TRY_CAST(data_limit_gb AS BIGINT) * 1024 END
    AS allowance_mb
FROM billing_plans
WHERE regexp_full_match(data_limit_gb, 'UNLIMITED|[0-9]{1,9}')
