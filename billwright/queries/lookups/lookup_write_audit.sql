-- uses: write_audit_trail
SELECT
    row_number() OVER (ORDER BY executed_at DESC, operation_id DESC, result_status = 'PENDING')::INT
        AS row_rank,
    operation_id, action_type, target_record_id, customer_id, result_status, executed_at
FROM write_audit_trail
WHERE executed_at >= '2025-06-29 18:00:00+00'
QUALIFY row_rank <= 100
