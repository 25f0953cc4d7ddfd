-- Every dispute row that has not been settled.
SELECT * FROM disputes WHERE status NOT IN ('RESOLVED_CREDIT', 'RESOLVED_NO_ACTION', 'CLOSED')
