-- uses: lookup_requests
SELECT
    dispute_id, customer_id, dispute_type, status, description,
    disputed_amount_usd::DECIMAL(18, 2) AS disputed_amount_usd, created_at, anomaly_id, updated_at,
    resolved_at, resolved_amount_usd::DECIMAL(18, 2) AS resolved_amount_usd
FROM disputes JOIN lookup_requests ON tool_name = 'dispute_history' AND id = customer_id
