"""Finance queries that reconcile billing with the ERP."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import finance, kpis, lookups, reports
from billwright.operators.rating import INVOICE_COLUMNS
from billwright.plans import finance as jobs
from billwright.queries.settings import RUN_TIME, get_derived_tables
from billwright.sources.inputs import Inputs
from billwright.sources.scratch import materialize
from billwright.sources.tables import create_scratch_warehouse


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each customer's ERP attributes, with defaults where ERP data is missing."""
    accounts = get_derived_tables(spark, data_dir).accounts
    return jobs.store_stamped(
        create_scratch_warehouse(spark), "account_dimension", accounts, RUN_TIME
    )


def procurement_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return approved purchase order totals per month, category and cost type."""
    monthly_totals = get_derived_tables(spark, data_dir).procurement
    return jobs.store_stamped(
        create_scratch_warehouse(spark), "procurement_monthly", monthly_totals, RUN_TIME
    )


def erp_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recognised, collected and overdue revenue per customer and month, invoiced or not."""
    return finance.aggregate_monthly_erp_revenue(
        get_derived_tables(spark, data_dir).orders
    )


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every invoice with the ledger, then store and return the result."""
    tables = get_derived_tables(spark, data_dir)
    invoices = materialize(tables.invoices.selectExpr(*INVOICE_COLUMNS))
    warehouse = create_scratch_warehouse(spark)
    return jobs.store_attribution(
        warehouse, invoices, tables.orders, tables.accounts, RUN_TIME
    )


def conformed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the KPI definitions and return the six conformed KPIs for each billed month."""
    tables = get_derived_tables(spark, data_dir)
    jobs.store_kpi_definitions(create_scratch_warehouse(spark), RUN_TIME)
    return kpis.compute_conformed_kpis(
        tables.attribution, tables.procurement, tables.accounts
    )


def billed_vs_recognized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed and recognised revenue for the last three months."""
    tables = get_derived_tables(spark, data_dir)
    recent_attribution = finance.revenue_attribution(
        tables.recent_invoices(3), tables.orders, tables.accounts
    )
    return reports.compare_billed_to_recognized(recent_attribution, RUN_TIME, months=3)


def variance_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance between invoices and the ledger, per account type."""
    return reports.compute_variance_by_account_type(
        get_derived_tables(spark, data_dir).attribution
    )


def segments_by_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer segments by the overdue share of their recognised revenue."""
    return reports.rank_segments_by_overdue_share(
        get_derived_tables(spark, data_dir).attribution
    )


def opex_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost as a share of billed revenue for the last six months."""
    tables = get_derived_tables(spark, data_dir)
    return reports.compute_opex_trend(
        tables.recent_invoices(6), tables.procurement, RUN_TIME, months=6
    )


def procurement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend for the three highest-spend procurement categories."""
    return reports.compute_procurement_trend(
        get_derived_tables(spark, data_dir).procurement
    )
