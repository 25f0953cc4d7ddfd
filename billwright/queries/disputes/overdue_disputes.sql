-- Still waiting, and created more than five days before the run.
SELECT dispute_id, customer_id, dispute_type, status, created_at
FROM disputes
WHERE status IN ('OPEN', 'UNDER_REVIEW') AND created_at < '2025-06-25 18:00:00+00'
