"""Streaming usage queries that process all available data, and reports on their estimates."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import reports
from billwright.operators.estimates import RUNNING_CHARGE_COLUMNS
from billwright.queries.settings import RUN_TIME, get_derived_tables
from billwright.sources.inputs import Inputs
from billwright.sources.tables import create_scratch_warehouse
from billwright.streaming import enrichment, expectations, month_close, running_charges
from billwright.streaming.dimensions import make_customers_loader, make_terms_loader
from billwright.streaming.runner import wait_for


def stream_enriched_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return usage events enriched with customer and plan terms."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    wait_for(enrichment.start_enrichment(inputs, make_terms_loader(inputs), warehouse))
    return enrichment.read_enriched(warehouse)


def stream_running_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly usage and estimated bill, including all late events."""
    warehouse = create_scratch_warehouse(spark)
    running_charges.run_running_charges(Inputs(spark, data_dir), warehouse)
    return (
        running_charges.get_totals_change_log(warehouse)
        .read()
        .selectExpr(*RUNNING_CHARGE_COLUMNS)
    )


def stream_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running charges, which are finalized two days after each month ends."""
    warehouse = create_scratch_warehouse(spark)
    month_close.run_month_close(Inputs(spark, data_dir), warehouse)
    return month_close.read_closing_charges(warehouse).selectExpr(
        *RUNNING_CHARGE_COLUMNS
    )


def stream_usage_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed events that failed each data quality check, per arrival month."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    events = inputs.stream("usage_events")
    wait_for(
        expectations.start_usage_checks(
            events, make_customers_loader(inputs), warehouse
        )
    )
    return expectations.read_check_totals(warehouse)


def top_running_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest estimated bills for the current month."""
    return reports.get_top_running_charges(
        get_derived_tables(spark, data_dir).recent_estimates(1), RUN_TIME
    )


def estimate_vs_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated and billed totals for the last three months."""
    tables = get_derived_tables(spark, data_dir)
    estimates = tables.recent_estimates(3)
    invoices = tables.recent_invoices(3)
    return reports.compare_estimated_to_billed(estimates, invoices, RUN_TIME, months=3)
