-- uses: runs_seen_by_loads
SELECT * FROM runs_seen_by_loads QUALIFY load_date = min(load_date) OVER (PARTITION BY run_id)
