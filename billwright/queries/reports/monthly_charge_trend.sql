-- uses: monthly_invoices, invoice_lines
WITH lines AS (
    SELECT event_month, charge_name, amount_usd FROM invoice_lines
    UNION ALL SELECT event_month, 'total_charges', total_charges FROM monthly_invoices
), calendar AS (
    SELECT
        charge_name,
        strftime(unnest(generate_series(
            strptime(min(event_month), '%Y-%m'), strptime(max(event_month), '%Y-%m'),
            INTERVAL 1 MONTH
        )), '%Y-%m') AS event_month
    FROM lines
    GROUP BY charge_name
), amounts AS (
    SELECT
        event_month, charge_name, coalesce(sum(amount_usd), 0)::DECIMAL(28, 2) AS amount,
        lag(amount) OVER (PARTITION BY charge_name ORDER BY event_month) AS previous
    FROM calendar LEFT JOIN lines USING (event_month, charge_name)
    GROUP BY event_month, charge_name
)
SELECT
    event_month, charge_name, amount AS amount_usd,
    (amount - previous)::DECIMAL(28, 2) AS change_usd,
    CASE WHEN previous > 0 THEN (change_usd * 10000) / (previous * 100) END AS change_pct
FROM amounts
