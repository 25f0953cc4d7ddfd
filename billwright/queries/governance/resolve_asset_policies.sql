-- uses: effective_policies, listed_tables
SELECT * FROM effective_policies
SEMI JOIN listed_tables USING (catalog_name, schema_name, table_name)
