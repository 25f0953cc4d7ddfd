-- Only a table's own tags count, whatever their values.
WITH tagged AS (
    SELECT
        catalog_name, schema_name, table_name,
        list_sort([t FOR t IN list(DISTINCT tag_name) IF starts_with(t, 'gov.')]) AS present
    FROM asset_tags
    WHERE schema_name IS NOT NULL AND table_name IS NOT NULL
    GROUP BY catalog_name, schema_name, table_name
)
SELECT
    catalog_name, schema_name, table_name,
    array_to_string([
        t FOR t IN ['gov.identity.mode', 'gov.pii.level', 'gov.audit.required']
        IF NOT list_contains(present, t)
    ], ', ') AS missing_tags,
    IF(present = [], 'none', array_to_string(present, ', ')) AS existing_tags
FROM tagged
WHERE missing_tags <> ''
