-- uses: operational_kpis
SELECT * FROM operational_kpis WHERE kpi_date >= '2025-06-23'
