-- uses: load_customers
WITH latest AS (
    SELECT * FROM erp_accounts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC) = 1
)
SELECT
    customer_id, plan, contract_start_dt,
    coalesce(erp_account_id, 'ACC-UNKNOWN-' || customer_id) AS erp_account_id,
    coalesce(account_type, 'UNKNOWN') AS account_type,
    coalesce(credit_rating, 'UNRATED') AS credit_rating,
    coalesce(payment_terms_days, 30) AS payment_terms_days,
    coalesce(account_status, 'ACTIVE') AS account_status,
    coalesce(ar_balance_usd, 0)::DECIMAL(18, 2) AS ar_balance_usd,
    coalesce(overdue_balance_usd, 0)::DECIMAL(18, 2) AS overdue_balance_usd,
    coalesce(lifetime_value_usd, 0)::DECIMAL(18, 2) AS lifetime_value_usd,
    coalesce(erp_region, 'UNKNOWN') AS erp_region,
    coalesce(erp_segment, 'UNKNOWN') AS erp_segment,
    coalesce(erp_source_system, 'UNKNOWN') AS erp_source_system
FROM load_customers LEFT JOIN latest USING (customer_id)
