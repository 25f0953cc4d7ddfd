-- The lowest customer id per device, and of those the lowest per phone number.
WITH by_device AS (
    SELECT * FROM subscribers
    QUALIFY device_id IS NULL OR customer_id = min(customer_id) OVER (PARTITION BY device_id)
)
SELECT * FROM by_device
QUALIFY phone_number IS NULL OR customer_id = min(customer_id) OVER (PARTITION BY phone_number)
