-- uses: billable_usage
-- Megabytes are rounded in whole numbers of thousandths, since DuckDB divides decimals as doubles.
WITH summed AS (
    SELECT
        device_id,
        strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m') AS event_month,
        coalesce(sum(bytes_transferred) FILTER (event_type = 'data_local'), 0) AS home,
        coalesce(sum(bytes_transferred) FILTER (event_type = 'data_roaming'), 0) AS away,
        coalesce(sum(ceil(minutes)) FILTER (event_type = 'call_mins_roaming'), 0)::BIGINT
            AS call_mins_roaming,
        coalesce(sum(ceil(minutes)) FILTER (event_type = 'call_mins_international'), 0)::BIGINT
            AS call_mins_international,
        count(*) FILTER (event_type = 'texts_roaming') AS texts_roaming,
        count(*) FILTER (event_type = 'texts_international') AS texts_international,
        count(*) AS event_count
    FROM billable_usage
    GROUP BY ALL
)
SELECT
    device_id,
    event_month,
    (sign(home) * ((abs(home) * 1000 + 524288) // 1048576) * 0.001)::DECIMAL(18, 3)
        AS data_local_mb,
    (sign(away) * ((abs(away) * 1000 + 524288) // 1048576) * 0.001)::DECIMAL(18, 3)
        AS data_roaming_mb,
    * EXCLUDE (device_id, event_month, home, away)
FROM summed
