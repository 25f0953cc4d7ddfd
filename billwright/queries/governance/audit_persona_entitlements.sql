-- uses: verified_calls
WITH requests AS (
    SELECT
        call_id, tool_name, coalesce(persona, 'customer_care') AS requested,
        coalesce(envelope ->> '$.user_groups[*]', []) AS user_groups,
        CASE requested
            WHEN 'customer_care' THEN true
            WHEN 'finance_ops' THEN user_groups && ['billing_finance', 'billing_leadership']
            WHEN 'executive' THEN user_groups && ['billing_leadership', 'c_suite']
            WHEN 'technical' THEN user_groups && ['platform_engineering', 'data_engineering']
        END AS entitled
    FROM verified_calls
)
SELECT
    call_id,
    CASE WHEN entitled THEN requested WHEN NOT entitled THEN 'customer_care' END
        AS effective_persona,
    entitled IS FALSE AS downgraded,
    CASE WHEN entitled IS NULL THEN 'UNKNOWN_PERSONA'
         WHEN tool_name = 'analytics'
             OR effective_persona IN ('customer_care', 'finance_ops') AND tool_name IN (
                 'customer', 'invoices', 'anomalies', 'account', 'attribution',
                 'stage', 'confirm', 'cancel'
             )
             OR effective_persona = 'customer_care'
                 AND tool_name IN ('faq', 'usage', 'dispute_history')
             OR effective_persona = 'finance_ops'
                 AND tool_name IN ('open_disputes', 'finance_summary', 'kpis')
             OR effective_persona = 'executive' AND tool_name = 'finance_summary'
             OR effective_persona = 'technical' AND tool_name = 'kpis'
             THEN 'ALLOW'
         ELSE 'DENY_TOOL' END AS decision
FROM requests
