"""Queries for billing anomalies and the daily monitoring workflow."""

from pyspark.sql import DataFrame, SparkSession

from billwright.config.prices import load_list_prices
from billwright.operators import anomalies, reports
from billwright.plans import daily, monitoring
from billwright.queries.settings import RUN_TIME, get_derived_tables
from billwright.sources.inputs import Inputs
from billwright.sources.tables import create_scratch_warehouse


def charge_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-customer charge baselines used for anomaly detection."""
    return anomalies.charge_baselines(get_derived_tables(spark, data_dir).invoices)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return anomalies: charges far above the customer's baseline."""
    warehouse = create_scratch_warehouse(spark)
    monitoring.replace_anomalies(
        warehouse, get_derived_tables(spark, data_dir).anomalies
    )
    return warehouse.read("anomalies")


def anomalies_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by type."""
    return reports.count_anomalies_by_type(
        get_derived_tables(spark, data_dir).anomalies
    )


def most_anomalous_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by anomaly count."""
    return reports.rank_customers_by_anomaly_count(
        get_derived_tables(spark, data_dir).anomalies
    )


def anomaly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue on flagged invoices per quarter."""
    return reports.compute_anomaly_exposure(
        get_derived_tables(spark, data_dir).anomalies
    )


def explain_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the charges on each flagged bill by their excess over the customer's baseline."""
    return anomalies.explain_spikes(get_derived_tables(spark, data_dir).invoices)


def unacknowledged_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by severity, excluding those acknowledged by a confirmed command."""
    tables = get_derived_tables(spark, data_dir)
    return reports.count_unacknowledged_by_severity(
        tables.anomalies_after(tables.commands)
    )


def daily_monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored table's row count after a simulated restart of the daily workflow.

    The run is stopped after the alerts stage, resumed, and then rerun in full. The counts must
    match those of a single uninterrupted run.
    """
    warehouse = create_scratch_warehouse(spark)
    inputs = Inputs(spark, data_dir)
    prices = load_list_prices(spark)
    for stop_after in ("alerts", None, None):
        daily.run_daily(
            inputs, warehouse, RUN_TIME, prices=prices, stop_after=stop_after
        )
    return daily.count_stored_rows(warehouse)
