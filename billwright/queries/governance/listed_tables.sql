-- Every table of the catalog once.
SELECT DISTINCT catalog_name, schema_name, table_name
FROM asset_tags
WHERE schema_name IS NOT NULL AND table_name IS NOT NULL
