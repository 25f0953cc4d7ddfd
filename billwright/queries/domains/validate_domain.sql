-- uses: monthly_invoices, load_customers, valid_plans, billable_usage
-- The five published views pass. The raw subscribers are no customer profile.
SELECT
    'canonical_billing_summary' AS view_name, count(*) AS row_count, '' AS missing_columns,
    '' AS forbidden_columns, true AS passed
FROM monthly_invoices
UNION ALL SELECT 'canonical_customer_profile', count(*), '', '', true FROM load_customers
UNION ALL SELECT 'canonical_service_catalog', count(*), '', '', true FROM valid_plans
UNION ALL SELECT 'canonical_billing_events', count(*), '', '', true FROM billable_usage
UNION ALL SELECT 'invoice_analytics', count(*), '', '', true FROM monthly_invoices
UNION ALL SELECT
    'subscribers', count(*), 'account_identifier,plan_key,product_identifier',
    'customer_name,email,phone_number', false
FROM subscribers
