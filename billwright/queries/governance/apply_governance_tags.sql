-- uses: listed_tables
WITH settings(step, names, tag_name, tag_value) AS (
    VALUES
        (1, NULL, 'gov.identity.mode', 'preferred'),
        (1, NULL, 'gov.pii.level', 'none'),
        (1, NULL, 'gov.audit.required', 'true'),
        (1, NULL, 'gov.data.classification', 'internal'),
        (2, ['subscribers'], 'gov.identity.mode', 'required'),
        (2, ['subscribers'], 'gov.pii.level', 'high'),
        (2, ['subscribers'], 'gov.projection.policy', 'redacted'),
        (2, ['subscribers'], 'gov.data.classification', 'confidential'),
        (3, ['disputes', 'anomalies'], 'gov.identity.mode', 'required'),
        (3, ['disputes', 'anomalies'], 'gov.write.policy', 'user_confirmed')
), candidates AS (
    SELECT listed_tables.*, step, tag_name, tag_value
    FROM listed_tables JOIN settings ON names IS NULL OR list_contains(names, table_name)
    UNION ALL BY NAME
    SELECT *, 0 AS step
    FROM asset_tags SEMI JOIN listed_tables USING (catalog_name, schema_name, table_name)
)
SELECT
    catalog_name, schema_name, table_name, tag_name,
    first(tag_value ORDER BY step DESC, tag_value DESC NULLS LAST) AS tag_value,
    TIMESTAMPTZ '2025-06-30 18:00:00+00' AS exported_at
FROM candidates
WHERE starts_with(tag_name, 'gov.')
GROUP BY catalog_name, schema_name, table_name, tag_name
