-- uses: monthly_invoices
SELECT
    customer_id,
    count(*) AS months,
    avg(total_charges) AS mean_total,
    avg(roaming_data_charges + roaming_call_charges + roaming_text_charges) AS mean_roaming,
    avg(international_call_charges + international_text_charges) AS mean_international,
    avg(data_charges_outside_allowance) AS mean_overage,
    stddev_samp(total_charges) AS stddev_total
FROM monthly_invoices
GROUP BY customer_id
HAVING count(*) >= 2
