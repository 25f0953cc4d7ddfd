-- uses: customer_pricing, valid_plans
-- The invoices as they stood on two earlier dates, from the usage that had arrived by then.
WITH summed AS (
    SELECT
        cutoff, customer_id, plan_key,
        strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m') AS event_month,
        greatest(sum(bytes_transferred) FILTER (event_type = 'data_local'), 0) AS home,
        greatest(sum(bytes_transferred) FILTER (event_type = 'data_roaming'), 0) AS away,
        greatest(sum(ceil(minutes)) FILTER (event_type = 'call_mins_roaming'), 0)::BIGINT
            AS away_minutes,
        greatest(sum(ceil(minutes)) FILTER (event_type = 'call_mins_international'), 0)::BIGINT
            AS abroad_minutes,
        count(*) FILTER (event_type = 'texts_roaming') AS away_texts,
        count(*) FILTER (event_type = 'texts_international') AS abroad_texts
    FROM usage_events
    JOIN customer_pricing USING (device_id)
    JOIN (VALUES (DATE '2025-01-01'), (DATE '2025-04-01')) AS cutoffs(cutoff)
        ON received_at AT TIME ZONE 'UTC' < cutoff
    WHERE event_ts AT TIME ZONE 'UTC' >= contract_start_dt
    GROUP BY ALL
)
SELECT
    cutoff, customer_id, event_month,
    ((home * 1000 + 524288) // 1048576 * 0.001)::DECIMAL(28, 3) AS home_mb,
    ((away * 1000 + 524288) // 1048576 * 0.001)::DECIMAL(28, 3) AS away_mb,
    round(greatest(home_mb - allowance_mb, 0) * overage_per_mb, 2) AS overage,
    round(away_mb * roam_data_per_mb, 2) + round(away_minutes * roam_call_per_min, 2)
        + round(away_texts * roam_text, 2) AS roaming,
    round(abroad_minutes * intl_call_per_min, 2) + round(abroad_texts * intl_text, 2)
        AS international,
    (monthly_fee + overage + roaming + international)::DECIMAL(18, 2) AS total_charges
FROM summed JOIN valid_plans USING (plan_key)
