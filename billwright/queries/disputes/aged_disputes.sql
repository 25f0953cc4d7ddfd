-- uses: open_disputes
SELECT
    customer_id, count(*) AS aged_count, min(created_at) AS oldest_created_at,
    coalesce(sum(disputed_amount_usd), 0)::DECIMAL(28, 2) AS disputed_usd
FROM open_disputes
WHERE created_at < '2025-06-23 18:00:00+00'
GROUP BY customer_id
