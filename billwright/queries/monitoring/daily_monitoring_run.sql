-- uses: monthly_invoices, detect_anomalies, daily_compute_cost, job_reliability
-- uses: warehouse_utilization, operational_kpis, revenue_attribution, finance_summary
-- uses: overdue_disputes
SELECT 'monthly_invoices' AS table_name, count(*) AS row_count FROM monthly_invoices
UNION ALL SELECT 'anomalies', count(*) FROM detect_anomalies
UNION ALL SELECT 'alerts', count(*) FROM detect_anomalies
UNION ALL SELECT 'daily_compute_cost', count(*) FROM daily_compute_cost
UNION ALL SELECT 'job_reliability', count(*) FROM job_reliability
UNION ALL SELECT 'warehouse_utilization', count(*) FROM warehouse_utilization
UNION ALL SELECT 'operational_kpis', count(*) FROM operational_kpis
UNION ALL SELECT 'revenue_attribution', count(*) FROM revenue_attribution
UNION ALL SELECT 'finance_summary', count(*) FROM finance_summary
UNION ALL SELECT 'disputes', count(*) FROM disputes
UNION ALL SELECT 'write_audit', 2 * count(*) FROM overdue_disputes
