-- uses: monthly_invoices
-- The rules are tested in whole cents: x is the amount, s its sum and q its sum of squares.
WITH tested AS (
    SELECT
        customer_id, event_month, plan_name, total_charges,
        unnest(['total_charge_spike', 'roaming_spike', 'international_spike', 'data_overage_spike'])
            AS anomaly_type,
        unnest([
            total_charges,
            roaming_data_charges + roaming_call_charges + roaming_text_charges,
            international_call_charges + international_text_charges,
            data_charges_outside_allowance
        ])::DECIMAL(18, 2) AS observed_value
    FROM monthly_invoices
), history AS (
    SELECT *, count(*) OVER w AS n, sum(x) OVER w AS s, sum(x * x) OVER w AS q
    FROM (SELECT *, (observed_value::DECIMAL(28, 2) * 100)::HUGEINT AS x FROM tested)
    WINDOW w AS (PARTITION BY customer_id, anomaly_type)
), fired AS (
    SELECT *, anomaly_type = 'total_charge_spike' AS is_total
    FROM history
    WHERE n >= 2 AND IF(
        anomaly_type = 'total_charge_spike',
        n * x > s AND (n * x - s) * (n * x - s) * (n - 1) > 4 * n * (n * q - s * s),
        s > 0 AND n * x > 3 * s
    )
)
SELECT
    concat_ws('-', customer_id, event_month, anomaly_type) AS anomaly_id,
    customer_id, event_month, anomaly_type, plan_name, total_charges, observed_value,
    s / (100 * n) AS baseline_mean,
    IF(is_total, (n * x - s) / 100 / sqrt((n * q - s * s) * n / 10000 / (n - 1)), n * x / s)
        AS score,
    concat(
        'Charged $', observed_value, ' against a mean of $', baseline_mean::VARCHAR::DECIMAL(18, 2),
        IF(is_total, ' (z-score ', ' (multiple '), score::VARCHAR::DECIMAL(28, 1), ')',
        IF(anomaly_type = 'data_overage_spike', ' on plan ' || plan_name, '')
    ) AS anomaly_detail,
    TIMESTAMPTZ '2025-06-30 18:00:00+00' AS detected_at
FROM fired
