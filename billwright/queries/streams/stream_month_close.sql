-- uses: estimates_by_policy
SELECT * EXCLUDE (closes, last_received_at) FROM estimates_by_policy WHERE closes
