-- uses: confirmed_commands
-- The confirmed commands, with the customer as a number and whether the reason names a status.
SELECT
    * REPLACE (
        CASE WHEN regexp_full_match(customer_id, '[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END
            AS customer_id
    ),
    coalesce(reason IN (
        'OPEN', 'UNDER_REVIEW', 'ESCALATED', 'RESOLVED_CREDIT', 'RESOLVED_NO_ACTION', 'CLOSED'
    ), false) AS names_status
FROM confirmed_commands
WHERE outcome = 'CONFIRMED'
