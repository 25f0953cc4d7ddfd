-- uses: stream_running_charges
SELECT
    row_number() OVER (ORDER BY round(estimated_total_charge, 6) DESC, customer_id)::INT
        AS row_rank,
    customer_id, plan_name, estimated_total_charge, last_event_ts
FROM stream_running_charges
WHERE event_month = '2025-06' AND estimated_total_charge IS NOT NULL
QUALIFY row_rank <= 10
