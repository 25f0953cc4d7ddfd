-- uses: finance_summary
SELECT * FROM finance_summary WHERE event_month >= '2025-03'
