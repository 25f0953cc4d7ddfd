-- uses: listed_tables
-- The policy of every table that is listed or that a call has touched.
WITH counting AS (
    SELECT catalog_name, schema_name, table_name, tag_name, max(tag_value) AS tag_value
    FROM asset_tags
    WHERE starts_with(tag_name, 'gov.') AND tag_value <> ''
    GROUP BY ALL
), objects AS (
    SELECT catalog_name, schema_name, table_name, map(list(tag_name), list(tag_value)) AS tags
    FROM counting
    GROUP BY ALL
), assets AS (
    FROM listed_tables UNION SELECT catalog_name, schema_name, table_name FROM assistant_calls
), nearest AS (
    SELECT
        a.*, coalesce(t.tags, s.tags, c.tags) AS tags,
        CASE WHEN t.tags IS NOT NULL THEN 'table' WHEN s.tags IS NOT NULL THEN 'schema'
             WHEN c.tags IS NOT NULL THEN 'catalog' ELSE 'default' END AS policy_level
    FROM assets a
    LEFT JOIN objects t USING (catalog_name, schema_name, table_name)
    LEFT JOIN (FROM objects WHERE table_name IS NULL) s USING (catalog_name, schema_name)
    LEFT JOIN (FROM objects WHERE table_name IS NULL AND schema_name IS NULL) c USING (catalog_name)
)
SELECT
    catalog_name, schema_name, table_name, policy_level,
    coalesce(tags['gov.identity.mode'], 'none') AS identity_mode,
    coalesce(tags['gov.pii.level'], 'none') AS pii_level,
    coalesce(lower(tags['gov.audit.required']) = 'true', false) AS audit_required,
    coalesce(array_to_string([
        name FOR name IN [
            regexp_replace(part, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
            FOR part IN string_split(tags['gov.allowed.personas'], ',')
        ] IF name <> ''
    ], ','), '') AS allowed_personas,
    coalesce(tags['gov.projection.policy'], 'full') AS projection_policy,
    coalesce(tags['gov.write.policy'], 'user_confirmed') AS write_policy,
    coalesce(tags['gov.data.classification'], 'internal') AS data_classification
FROM nearest
