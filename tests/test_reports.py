"""Tests for report edge cases that the sample data does not cover."""

from billwright.operators import reports
from tests.building import INVOICE_SCHEMA, NOW, make_df, make_invoice, values


def bills(spark, *rows):
    return make_df(spark, INVOICE_SCHEMA, rows)


def test_monthly_trend_fills_months_without_invoices(spark):
    invoices_df = bills(
        spark, make_invoice(1, "2024-11", 40), make_invoice(1, "2025-02", 10)
    )
    assert values(
        reports.monthly_trend(invoices_df, ["total_charges"]).drop("charge_name")
    ) == [
        ("2024-11", "40.00", None, None),
        ("2024-12", "0.00", "-40.00", -100.0),
        ("2025-01", "0.00", "0.00", None),
        ("2025-02", "10.00", "10.00", None),
    ]


def test_average_bill_returns_overall_row_for_empty_input(spark):
    assert values(reports.average_bill(bills(spark))) == [("all", "ALL", 0, None)]


def test_plans_with_equal_means_share_a_rank(spark):
    fees = {"a": [0.1], "b": [0.1, 0.1, 0.1], "c": [0.09]}
    invoices_df = bills(
        spark,
        *(make_invoice(fee=fee, plan_name=name) for name in fees for fee in fees[name]),
    )
    ranked_df = reports.rank_plans_by_charge(invoices_df, "monthly_charges")
    assert values(ranked_df, "plan_name", "plan_rank") == [("a", 1), ("b", 1), ("c", 3)]


def test_top_customers_respects_charge_months_and_k_arguments(spark):
    invoices_df = bills(
        spark,
        make_invoice(1, "2025-04", roaming_data_charges=99),
        make_invoice(1, "2025-07", roaming_data_charges=99),
        *(
            make_invoice(customer_id, "2025-05", roaming_data_charges=5)
            for customer_id in (4, 3, 2)
        ),
    )
    top_df = reports.top_customers(
        invoices_df, NOW, "roaming_data_charges", months=2, k=2
    )
    assert values(top_df) == [(1, 2, 1, "5.00"), (2, 3, 1, "5.00")]


def test_highest_bill_tie_resolves_to_earliest_month(spark):
    fees = {"2025-01": 100, "2025-02": 101, "2025-03": 150, "2025-04": 150}
    invoices_df = bills(
        spark, *(make_invoice(1, month, fee) for month, fee in fees.items())
    )
    assert values(reports.bills_above(invoices_df)) == [(1, 3, "150.00", "2025-03")]


def test_segment_without_revenue_has_null_rank(spark):
    schema = """
        erp_segment STRING, erp_overdue_revenue_usd DECIMAL(28, 2),
        erp_recognized_revenue_usd DECIMAL(28, 2)
    """
    attribution_df = make_df(
        spark, schema, [("a", 5, 0), ("b", 1, 3), ("c", 2, 6), ("d", 0, 1)]
    )
    segment_ranks = values(
        reports.rank_segments_by_overdue_share(attribution_df),
        "erp_segment",
        "segment_rank",
    )
    assert segment_ranks == [("a", None), ("b", 1), ("c", 1), ("d", 3)]
