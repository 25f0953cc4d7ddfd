-- uses: job_reliability
SELECT * FROM job_reliability WHERE is_billing_job
