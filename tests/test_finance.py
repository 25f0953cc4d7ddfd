"""Tests for ERP feeds and their reconciliation with invoices."""

import os

import pytest

from billwright.errors import DataQualityError
from billwright.operators import finance, kpis
from billwright.plans import finance as jobs
from tests.building import (
    INVOICE_SCHEMA,
    NOW,
    at,
    make_df,
    make_invoice,
    order,
    subscriber,
    values,
)

LEDGER_CUSTOMERS = [None, -5, 1, 1, 2, 3, 2**63 - 1]


def make_account_dimension(spark, customer_ids, accounts=()):
    customers_df = make_df(spark, "subscribers", map(subscriber, customer_ids))
    return finance.account_dimension(
        customers_df, make_df(spark, "erp_accounts", accounts)
    )


def test_keeps_latest_record_per_order(spark):
    orders = [
        order("A", 900),
        order("A", 1, ingested_at=at("2025-03-01")),
        order("B", None, customer_id=None),
        order("B", -2, customer_id=None),
    ]
    latest_df = finance.get_latest_orders(make_df(spark, "erp_orders", orders))
    amounts = values(latest_df, "erp_order_id", "recognized_revenue_usd")
    assert amounts == [("A", "1.00"), ("B", "-2.00")]


def test_account_nulls_are_not_filled_from_older_extracts(spark):
    accounts = [
        {"customer_id": 1, "ingested_at": at("2025-01-01"), "credit_rating": "AA"},
        {"customer_id": 1, "ingested_at": at("2025-02-01"), "erp_account_id": ""},
        {"customer_id": 9, "ingested_at": at("2025-02-01")},
    ]
    columns = (
        "erp_account_id",
        "credit_rating",
        "payment_terms_days",
        "ar_balance_usd",
    )
    assert values(make_account_dimension(spark, [1, 2], accounts), *columns) == [
        ("", "UNRATED", 30, "0.00"),
        ("ACC-UNKNOWN-2", "UNRATED", 30, "0.00"),
    ]


def test_variance_for_matched_zero_revenue_and_unmatched_invoices(spark):
    invoices_df = make_df(
        spark, INVOICE_SCHEMA, [make_invoice(n, fee=110) for n in (1, 2, 3)]
    )
    orders = [
        order("A", 60),
        order("B", 40, collection_status="OVERDUE"),
        order("C", 0, customer_id=2),
        order("D", None, customer_id=3),
        order("E", 5, customer_id=3, order_month="2025/01"),
    ]
    attribution_df = finance.revenue_attribution(
        invoices_df,
        make_df(spark, "erp_orders", orders),
        make_account_dimension(spark, [1, 2, 3]),
    )
    columns = (
        "erp_overdue_revenue_usd",
        "revenue_variance_usd",
        "revenue_variance_pct",
    )
    assert values(attribution_df, "customer_id", "erp_matched", *columns) == [
        (1, True, "40.00", "10.00", 10.0),
        (2, True, "0.00", "110.00", None),
        (3, False, "0.00", "0.00", None),
    ]


def test_join_fanout_blocks_attribution_write(spark, warehouse):
    finance.check_fanout(100, 105)
    with pytest.raises(DataQualityError):
        finance.check_fanout(100, 106)
    invoices_df = make_df(spark, INVOICE_SCHEMA, [make_invoice()])
    orders_df = make_df(spark, "erp_orders", [])
    with pytest.raises(DataQualityError):
        jobs.store_attribution(
            warehouse,
            invoices_df,
            orders_df,
            make_account_dimension(spark, [1, 1]),
            NOW,
        )
    assert not warehouse.table("revenue_attribution").exists()


def test_normalizes_fx_quotes_to_usd_per_unit(spark):
    day = NOW.date()
    quotes = [
        (day, "USD", "EUR", 0.8),
        (day, "USD", "JPY", 0.0),
        (day, "CHF", "USD", 1.1),
    ]
    assert values(
        finance.fx_daily(make_df(spark, "fx_rates", quotes)), "usd_per_unit"
    ) == [
        None,
        1.1,
        1.25,
    ]


def test_kpi_definitions_contain_expected_formulas(spark):
    formulas = dict(values(kpis.kpi_definitions(spark), "kpi_code", "formula"))
    assert len(formulas) == 6
    assert formulas["ARPU_MONTHLY"] == "billed / invoices"
    assert formulas["OVERDUE_AR_RATIO"] == "100 * overdue / receivable"
