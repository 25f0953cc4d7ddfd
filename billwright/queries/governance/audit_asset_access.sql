-- uses: verified_calls, effective_policies
SELECT
    call_id, envelope ->> 'user_email' AS user_email, identity_mode, audit_required,
    CASE WHEN status <> 'valid' AND identity_mode = 'required' THEN 'DENY_IDENTITY'
         WHEN status <> 'valid' AND tool_name = 'confirm' THEN 'DENY_WRITE'
         WHEN status = 'valid' AND allowed_personas <> ''
             AND NOT list_contains(string_split(allowed_personas, ','), envelope ->> 'persona')
             THEN 'DENY_PERSONA'
         ELSE 'ALLOW' END AS decision
FROM verified_calls c
JOIN effective_policies p
    ON c.catalog_name IS NOT DISTINCT FROM p.catalog_name
    AND c.schema_name IS NOT DISTINCT FROM p.schema_name
    AND c.table_name IS NOT DISTINCT FROM p.table_name
