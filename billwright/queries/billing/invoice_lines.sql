-- uses: monthly_invoices
-- The six charges of each invoice as rows, numbered in their usual order.
SELECT
    customer_id, event_month, plan_name,
    unnest([1, 2, 3, 4, 5, 6]) AS charge_category,
    unnest([
        'data_charges_outside_allowance', 'roaming_data_charges', 'roaming_call_charges',
        'roaming_text_charges', 'international_call_charges', 'international_text_charges'
    ]) AS charge_name,
    unnest([
        data_charges_outside_allowance, roaming_data_charges, roaming_call_charges,
        roaming_text_charges, international_call_charges, international_text_charges
    ]) AS amount_usd
FROM monthly_invoices
