-- A statement is inserted by the first of the two loads whose window holds its date.
SELECT DISTINCT
    statement_id, tenant_id, compute.warehouse_id, execution_status, statement_type,
    total_duration_ms, execution_duration_ms,
    waiting_at_capacity_duration_ms AS waiting_at_capacity_ms, read_rows, produced_rows,
    start_time, end_time, client_application,
    IF(start_time < '2025-06-16 00:00:00+00', DATE '2025-06-15', DATE '2025-06-30') AS load_date
FROM query_history
WHERE compute.warehouse_id IS NOT NULL
    AND (start_time AT TIME ZONE 'UTC')::DATE BETWEEN '2025-05-16' AND '2025-06-30'
