"""Reconcile invoices with ERP feeds to produce monthly finance metrics."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from billwright.errors import MissingInputError
from billwright.functions.dates import timestamp_literal
from billwright.operators import finance, kpis
from billwright.session import run_concurrently
from billwright.sources.erp import REQUIRED_FEEDS
from billwright.sources.tables import Warehouse


def publish_orders(order_feed: DataFrame) -> DataFrame:
    """Publish the latest record for each ERP order as the ``erp_orders_current`` view."""
    orders = finance.get_latest_orders(order_feed)
    orders.createOrReplaceTempView("erp_orders_current")
    return orders


def store_stamped(
    warehouse: Warehouse, name: str, rows: DataFrame, as_of: datetime
) -> DataFrame:
    """Overwrite a table, adding ``as_of`` as ``refreshed_at``; return it without that column."""
    return warehouse.store(name, _with_refreshed_at(rows, as_of)).drop("refreshed_at")


def store_attribution(
    warehouse: Warehouse,
    invoices: DataFrame,
    orders: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Overwrite and return ``revenue_attribution``, rejecting the write on join fan-out."""
    table = warehouse.table("revenue_attribution")
    table.replace(
        _with_refreshed_at(
            finance.revenue_attribution(invoices, orders, accounts), as_of
        ),
        check=partial(finance.check_fanout, invoices.count()),
    )
    return table.read().drop("refreshed_at")


def store_kpi_definitions(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Overwrite and return ``kpi_definitions``."""
    return store_stamped(
        warehouse, "kpi_definitions", kpis.kpi_definitions(warehouse.spark), as_of
    )


def run_finance(
    feeds: Mapping[str, DataFrame],
    invoices: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
) -> DataFrame:
    """Overwrite the finance tables and return the summary.

    Writes ``account_dimension``, ``procurement_monthly``, ``kpi_definitions``,
    ``revenue_attribution`` and ``finance_summary``, plus ``fx_daily`` if there is an FX rate feed.
    Nothing is written if a required feed is missing.
    """
    missing_feeds = [feed for feed in REQUIRED_FEEDS if feed not in feeds]
    if missing_feeds:
        raise MissingInputError(
            f"the finance job lacks the ERP feeds: {', '.join(missing_feeds)}"
        )
    store_table = partial(store_stamped, warehouse, as_of=as_of)

    def reconcile_revenue() -> DataFrame:
        account_dim = finance.account_dimension(customers, feeds["erp_accounts"])
        accounts = store_table("account_dimension", account_dim)
        orders = publish_orders(feeds["erp_orders"])
        return store_attribution(warehouse, invoices, orders, accounts, as_of)

    def store_procurement() -> DataFrame:
        return store_table(
            "procurement_monthly",
            finance.procurement_monthly(feeds["procurement_costs"]),
        )

    def store_rates_and_definitions() -> None:
        store_kpi_definitions(warehouse, as_of)
        if "fx_rates" in feeds:
            store_table("fx_daily", finance.fx_daily(feeds["fx_rates"]))

    attribution, procurement, _ = run_concurrently(
        warehouse.spark,
        reconcile_revenue,
        store_procurement,
        store_rates_and_definitions,
    )
    return store_table(
        "finance_summary", finance.finance_summary(attribution, procurement)
    )


def _with_refreshed_at(rows: DataFrame, as_of: datetime) -> DataFrame:
    return rows.selectExpr("*", f"{timestamp_literal(as_of)} AS refreshed_at")
