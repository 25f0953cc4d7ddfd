-- uses: account_dimension, lookup_requests
SELECT
    customer_id, erp_account_id, account_type, credit_rating, payment_terms_days, account_status,
    ar_balance_usd, overdue_balance_usd, erp_segment, erp_source_system
FROM account_dimension JOIN lookup_requests ON tool_name = 'account' AND id = customer_id
