"""Queries for data platform cost and health."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billwright.config.prices import load_list_prices
from billwright.functions.dates import DateWindow
from billwright.operators import lookups, telemetry
from billwright.plans import telemetry as jobs
from billwright.queries.settings import RUN_TIME, get_derived_tables
from billwright.sources.inputs import Inputs
from billwright.sources.tables import Warehouse, create_scratch_warehouse

# Two loads whose 31-day windows overlap by half.
_LOAD_DATES = (date(2025, 6, 15), RUN_TIME.date())


def ingest_compute_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored compute usage records after two overlapping loads."""
    return _ingest_in_two_runs(spark, data_dir, jobs.ingest_compute_usage).read(
        "compute_usage"
    )


def ingest_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored job runs after two overlapping loads."""
    return _ingest_in_two_runs(spark, data_dir, jobs.ingest_job_runs).read("job_runs")


def ingest_query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored SQL warehouse query history after two overlapping loads."""
    return _ingest_in_two_runs(spark, data_dir, jobs.ingest_query_history).read(
        "query_history"
    )


def daily_compute_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return usage and list-price cost per day, product and resource."""
    return create_scratch_warehouse(spark).store(
        "daily_compute_cost", _compute_daily_cost(spark, data_dir)
    )


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each job's success rate, durations and latest state, and register the SQL lookup."""
    reliability = create_scratch_warehouse(spark).store(
        "job_reliability", get_derived_tables(spark, data_dir).reliability
    )
    lookups.JOB_RELIABILITY.register(reliability, RUN_TIME)
    return reliability


def warehouse_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return hourly load, failure, latency and queueing metrics per SQL warehouse."""
    hourly_utilization = get_derived_tables(spark, data_dir).utilization
    return create_scratch_warehouse(spark).store(
        "warehouse_utilization", hourly_utilization
    )


def warehouse_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact latency percentiles per SQL warehouse over the last 31 days."""
    return telemetry.compute_warehouse_latency(
        get_derived_tables(spark, data_dir).statements
    )


def daily_cost_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage and cost for the last 31 days, flagging usage increases above 50%."""
    return telemetry.flag_cost_spikes(
        _compute_daily_cost(spark, data_dir), DateWindow.ending(RUN_TIME)
    )


def cost_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the days with a usage spike."""
    return (
        daily_cost_spikes(spark, data_dir)
        .filter("cost_anomaly_flag")
        .drop("cost_anomaly_flag")
    )


def recent_compute_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compute units and cost for the last seven days."""
    last_week = DateWindow.ending(RUN_TIME, days_back=6)
    return telemetry.summarize_window_usage(
        daily_cost_spikes(spark, data_dir), last_week
    )


def operational_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the telemetry job, register the SQL lookup and return the stored daily KPIs."""
    warehouse = create_scratch_warehouse(spark)
    jobs.run_telemetry(
        Inputs(spark, data_dir), warehouse, RUN_TIME, prices=load_list_prices(spark)
    )
    kpis = warehouse.read("operational_kpis")
    lookups.OPERATIONAL_KPIS.register(kpis, RUN_TIME)
    return kpis


def platform_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage, cost and BI latency for the last seven days with the previous seven."""
    kpis = get_derived_tables(spark, data_dir).operational_kpis(load_list_prices(spark))
    return telemetry.compare_week_over_week(kpis, RUN_TIME.date())


def failing_billing_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing jobs that failed or timed out in the last 30 days."""
    return telemetry.get_failing_billing_jobs(
        get_derived_tables(spark, data_dir).reliability
    )


def _compute_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.price_usage(
        get_derived_tables(spark, data_dir).daily_compute, load_list_prices(spark)
    )


def _ingest_in_two_runs(
    spark: SparkSession,
    data_dir: str,
    ingest: Callable[[Inputs, Warehouse, DateWindow], int],
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    for load_date in _LOAD_DATES:
        ingest(Inputs(spark, data_dir), warehouse, DateWindow.ending(load_date))
    return warehouse
