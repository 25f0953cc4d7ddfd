"""Tests for reports on small datasets, with hand-calculated results and boundary values."""

from datetime import timedelta

import pytest

from billwright.operators import disputes, finance, kpis, reports
from tests.building import (
    INVOICE_SCHEMA,
    NOW,
    make_dispute,
    make_df,
    make_invoice,
    values,
)

USD = "DECIMAL(18, 2)"


@pytest.fixture(scope="module")
def attribution(spark):
    schema = f"""
        customer_id BIGINT, event_month STRING, account_type STRING, erp_matched BOOLEAN,
        billed_total_usd {USD}, erp_recognized_revenue_usd {USD}, revenue_variance_usd {USD},
        erp_collected_revenue_usd {USD}, erp_overdue_revenue_usd {USD}, billed_roaming_usd {USD},
        billed_intl_usd {USD}
    """
    rows = [
        (1, "2025-06", "HOME", True, 110, 100, 10, 100, 0, 25, 0),
        (2, "2025-06", "HOME", True, "90.01", 100, "-9.99", 0, "0.01", 0, 5),
        (3, "2025-06", "FIRM", False, "49.99", 0, 0, 0, 0, 0, 0),
        (1, "2025-04", "HOME", True, 90, 100, -10, 0, 0, 0, 0),
        (3, "2025-03", "FIRM", True, 0, -5, 5, 0, 0, 0, 0),
    ]
    return make_df(spark, schema, rows)


@pytest.fixture(scope="module")
def procurement(spark):
    def make_purchase_order(
        month, category, cost, po="PO", vendor="Acme", status="APPROVED"
    ):
        return month, category, po, vendor, cost, "OPEX", status, NOW

    orders = [
        make_purchase_order("2025-06", "rent", 40),
        make_purchase_order("2025-06", "rent", -10, po=None, vendor="acme"),
        make_purchase_order("2025-06", "rent", None, vendor=None),
        make_purchase_order("2025-06", "rent", 999, status="approved"),
        make_purchase_order("2025-06", "power", 20),
        make_purchase_order("2025-03", "rent", 10),
        make_purchase_order("2025-03", "ads", 20),
    ]
    return finance.procurement_monthly(make_df(spark, "procurement_costs", orders))


@pytest.fixture(scope="module")
def anomalies(spark):
    schema = f"""
        customer_id BIGINT, event_month STRING, total_charges {USD}, acknowledged_at TIMESTAMP
    """
    rows = [
        *[(1, "2025-06", "200.01", None)] * 2,
        (2, "2025-03", 200, None),
        (2, "2025-04", "100.01", None),
        (3, "2025-06", 500, NOW),
        (4, "2025-01", 100, None),
    ]
    return make_df(spark, schema, rows)


@pytest.fixture(scope="module")
def complaints(spark):
    week = timedelta(days=7)
    just_over_week = week + timedelta(seconds=1)
    rows = [
        *[
            make_dispute(
                age=just_over_week, disputed_amount_usd=5, event_month="2025-06"
            )
        ]
        * 2,
        make_dispute(status="ESCALATED", age=week, disputed_amount_usd=1),
        make_dispute(
            status="closed", age=2 * week, customer_id=2, dispute_type="ROAMING"
        ),
        make_dispute(
            status="CLOSED", age=2 * week, customer_id=3, event_month="2025-06"
        ),
    ]
    return make_df(spark, "disputes", rows)


def test_procurement_counts_only_orders_with_exact_approved_status(procurement):
    assert values(procurement.filter("event_month = '2025-06'").drop("cost_type")) == [
        ("2025-06", "power", "20.00", 1, 1),
        ("2025-06", "rent", "30.00", 2, 2),
    ]


def test_procurement_trend_breaks_ties_by_name_and_skips_empty_months(procurement):
    assert values(reports.compute_procurement_trend(procurement, k=2)) == [
        ("ads", "2025-03", 2, "20.00", None),
        ("rent", "2025-03", 1, "10.00", None),
        ("rent", "2025-06", 1, "30.00", "20.00"),
    ]


def test_opex_trend_covers_six_months_without_double_counting_costs(spark, procurement):
    rows = [
        make_invoice(1, "2025-06", 150),
        make_invoice(2, "2025-06", 50),
        make_invoice(),
        make_invoice(1, "2024-12"),
    ]
    assert values(
        reports.compute_opex_trend(
            make_df(spark, INVOICE_SCHEMA, rows), procurement, NOW
        )
    ) == [
        ("2025-01", "20.00", None, None),
        ("2025-06", "200.00", "50.00", 25),
    ]


def test_conformed_kpis_match_expected_values(spark, attribution, procurement):
    balances = [(1, 60, 10), (2, 30, 6), (3, -10, 0), (9, 1000, 1000)]
    schema = f"customer_id BIGINT, ar_balance_usd {USD}, overdue_balance_usd {USD}"
    accounts_df = make_df(spark, schema, balances)
    kpis_df = kpis.compute_conformed_kpis(attribution, procurement, accounts_df)
    assert dict(
        values(kpis_df.filter("event_month = '2025-06'"), "kpi_code", "kpi_value")
    ) == {
        "ARPU_MONTHLY": pytest.approx(250 / 3),
        "COLLECTION_RATE": 40,
        "OPEX_RATIO": 20,
        "ROAMING_REV_PCT": 10,
        "INTL_REV_PCT": 2,
        "OVERDUE_AR_RATIO": 20,
    }
    assert values(kpis_df.filter("event_month = '2025-03'"), "kpi_value") == [
        None
    ] * 5 + [0]


def test_billed_vs_recognized_covers_three_calendar_months(attribution):
    assert values(reports.compare_billed_to_recognized(attribution, NOW)) == [
        ("2025-04", 1, 1, "90.00", "100.00", "-10.00"),
        ("2025-06", 3, 2, "250.00", "200.00", "50.00"),
    ]


def test_absolute_variance_of_exactly_ten_percent_is_large(attribution):
    assert values(reports.compute_variance_by_account_type(attribution)) == [
        ("FIRM", 2, "49.99", "-5.00", "5.00", 0),
        ("HOME", 3, "290.01", "300.00", "-9.99", 2),
    ]


def test_billing_health_counts_invoice_with_multiple_risks_once(
    attribution, anomalies, complaints, procurement
):
    assert values(
        reports.summarize_billing_health(
            attribution, anomalies, complaints, procurement
        )
    ) == [
        ("2025-03", 1, "0.00", "0.00", "0.00", "0.00", "0.00", 0, "0.00", 0, None),
        ("2025-04", 1, "90.00", "0.00", "0.00", "90.00", "0.00", 1, "90.00", 0, None),
        (
            "2025-06",
            3,
            "250.00",
            "110.00",
            "110.00",
            "110.00",
            "90.01",
            2,
            "200.01",
            2,
            20,
        ),
    ]


def test_anomaly_reports(anomalies):
    top_customers_df = reports.rank_customers_by_anomaly_count(anomalies, k=3)
    assert values(top_customers_df) == [(1, 1, 2, 1), (2, 2, 2, 2), (3, 3, 1, 1)]
    assert values(reports.count_unacknowledged_by_severity(anomalies)) == [
        ("CRITICAL", 2, 1),
        ("HIGH", 2, 1),
        ("MEDIUM", 1, 1),
    ]
    assert values(reports.compute_anomaly_exposure(anomalies)) == [
        ("2025-Q1", 2, 2, "300.00"),
        ("2025-Q2", 3, 3, "800.02"),
    ]
    assert values(
        reports.summarize_unalerted_by_customer(anomalies.filter("customer_id < 3"))
    ) == [
        (1, 2, "2025-06", "200.01"),
        (2, 2, "2025-03", "200.00"),
    ]


def test_unknown_dispute_status_is_open_and_aging_threshold_is_exclusive(complaints):
    assert values(disputes.summarize_open_disputes(complaints)) == [
        ("all", "ALL", 4, "11.00"),
        ("type", "OVERCHARGE", 3, "11.00"),
        ("type", "ROAMING", 1, "0.00"),
    ]
    assert values(disputes.summarize_aged_disputes(complaints, NOW)) == [
        (1, 2, NOW - timedelta(days=7, seconds=1), "10.00"),
        (2, 1, NOW - timedelta(days=14), "0.00"),
    ]


def test_customer_counts_include_plans_without_customers(spark):
    plans_df = make_df(spark, "plan_key BIGINT, plan_name STRING", [(1, "a"), (2, "b")])
    customers_df = make_df(spark, "plan BIGINT", [(1,), (1,), (9,), (None,)])
    assert values(reports.count_customers_per_plan(customers_df, plans_df)) == [
        (1, "a", 2),
        (2, "b", 0),
    ]


def test_mean_charge_by_contract_length_weights_invoices_equally(spark):
    rows = [(1, 12, 10), (1, 12, 20), (2, 12, 60), (3, None, 5)]
    invoices_df = make_df(
        spark, f"customer_id BIGINT, contract_months INT, total_charges {USD}", rows
    )
    assert values(reports.compare_terms(invoices_df)) == [
        (None, 1, 1, 5),
        (12, 2, 3, 30),
    ]


def test_estimated_charge_reports(spark):
    schema = """
        customer_id BIGINT, event_month STRING, estimated_total_charge DOUBLE, plan_name STRING,
        last_event_ts TIMESTAMP
    """
    rows = [
        (2, "2025-06", 30 + 1e-8),
        (1, "2025-06", 30),
        (3, "2025-06", None),
        (4, "2025-05", 99),
    ]
    estimates_df = make_df(spark, schema, [(*row, "a", NOW) for row in rows])
    top_charges_df = reports.get_top_running_charges(estimates_df, NOW)
    assert values(top_charges_df, "row_rank", "customer_id") == [(1, 1), (2, 2)]
    invoice_rows = [
        make_invoice(1, month, 61) for month in ("2025-06", "2025-04", "2025-03")
    ]
    invoices_df = make_df(spark, INVOICE_SCHEMA, invoice_rows)
    assert values(
        reports.compare_estimated_to_billed(estimates_df, invoices_df, NOW)
    ) == [
        ("2025-04", 0, 0, 1, "61.00", 61),
        ("2025-05", 1, 99, 0, "0.00", -99),
        ("2025-06", 2, pytest.approx(60), 1, "61.00", pytest.approx(1)),
    ]


def test_customer_briefing_shows_latest_invoice_and_open_items(
    spark, anomalies, complaints
):
    terms_df = make_df(
        spark, "customer_id BIGINT, plan_name STRING", [(1, "a"), (3, None)]
    )
    schema = f"customer_id BIGINT, account_status STRING, overdue_balance_usd {USD}"
    accounts_df = make_df(spark, schema, [(1, "ACTIVE", 7), (3, "CLOSED", 0)])
    invoices_df = make_df(
        spark,
        INVOICE_SCHEMA,
        [make_invoice(1, "2025-01", 99), make_invoice(1, "2025-02", 20)],
    )
    assert values(
        reports.customer_briefing(
            terms_df, accounts_df, invoices_df, anomalies, complaints
        )
    ) == [
        (1, "a", "ACTIVE", "7.00", "2025-02", "20.00", 2, 3, "11.00"),
        (3, None, "CLOSED", "0.00", None, None, 0, 0, "0.00"),
    ]
