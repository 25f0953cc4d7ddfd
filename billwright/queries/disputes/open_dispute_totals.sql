-- uses: open_disputes
SELECT
    IF(grouping(dispute_type) = 1, 'all', 'type') AS row_scope,
    coalesce(dispute_type, 'ALL') AS dispute_type,
    count(*) AS dispute_count,
    coalesce(sum(disputed_amount_usd), 0)::DECIMAL(28, 2) AS disputed_usd
FROM open_disputes
GROUP BY ROLLUP (dispute_type)
