-- uses: load_customers
SELECT customer_id, device_id, plan, contract_start_dt
FROM load_customers
WHERE (
    SELECT count(DISTINCT tag_name) = 2
    FROM asset_tags
    WHERE catalog_name = 'corp' AND schema_name = 'billing' AND table_name = 'subscribers'
        AND (tag_name = 'gov.identity.mode' AND tag_value = 'required'
            OR tag_name = 'gov.pii.level' AND tag_value = 'high')
)
