"""Telemetry job that builds daily cost and health metrics from three raw platform logs.

Each ingest function returns the number of rows inserted, or None if its source log is missing.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.dates import DateWindow
from billwright.operators import telemetry
from billwright.session import run_concurrently
from billwright.sources.inputs import Inputs
from billwright.sources.tables import Warehouse

log = logging.getLogger(__name__)

# Target table schema for each log.
LOG_SCHEMAS = {
    "compute_usage": """
        record_id STRING NOT NULL, tenant_id STRING, usage_date DATE, usage_start_time TIMESTAMP,
        usage_end_time TIMESTAMP, sku_name STRING, usage_quantity DECIMAL(18, 6), usage_unit STRING,
        billing_origin_product STRING, job_id STRING, cluster_id STRING, endpoint_name STRING,
        warehouse_id STRING, usage_type STRING, load_date DATE
    """,
    "job_runs": """
        run_id STRING NOT NULL, tenant_id STRING, job_id STRING, job_name STRING,
        creator_user_name STRING, run_name STRING, run_type STRING, trigger_type STRING,
        start_time TIMESTAMP, end_time TIMESTAMP, result_state STRING, run_duration_minutes DOUBLE,
        load_date DATE
    """,
    "query_history": """
        statement_id STRING NOT NULL, tenant_id STRING, warehouse_id STRING,
        execution_status STRING, statement_type STRING, total_duration_ms BIGINT,
        execution_duration_ms BIGINT, waiting_at_capacity_ms BIGINT, read_rows BIGINT,
        produced_rows BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, client_application STRING,
        load_date DATE
    """,
}
# Event-time column used to filter each log to a date window.
TIME_COLUMNS = {
    "compute_usage": "usage_start_time",
    "job_runs": "period_start_time",
    "query_history": "start_time",
}
JOBS_SCHEMA = """
    job_id STRING NOT NULL, job_name STRING, creator_user_name STRING, named_at TIMESTAMP,
    run_id STRING
"""


def ingest_compute_usage(
    inputs: Inputs, warehouse: Warehouse, window: DateWindow, tenant: str | None = None
) -> int | None:
    """Insert the window's new records into ``compute_usage`` and return the inserted count."""

    def extract(usage: DataFrame) -> DataFrame:
        return telemetry.extract_compute_records(usage, window, tenant)

    return _ingest_log(inputs, warehouse, "compute_usage", "record_id", window, extract)


def sync_jobs(inputs: Inputs, warehouse: Warehouse, tenant: str | None = None) -> None:
    """Upsert job entries from the ``job_runs`` input into ``jobs``, keeping one row per job.

    The input is not filtered by date because a job's latest name may arrive late. Stale and
    duplicate entries have no effect.
    """
    table = warehouse.table("jobs")
    table.create(JOBS_SCHEMA)
    if not inputs.has("job_runs"):
        log.warning("Skipping jobs: there is nothing at %s", inputs.path("job_runs"))
        return
    inputs.require_columns("job_runs")
    entries = telemetry.extract_job_entries(inputs.read("job_runs"), tenant)
    table.update(
        lambda existing: telemetry.get_latest_job_entries(existing.unionByName(entries))
    )


def ingest_job_runs(
    inputs: Inputs,
    warehouse: Warehouse,
    window: DateWindow,
    tenant: str | None = None,
    jobs: DataFrame | None = None,
) -> int | None:
    """Insert the window's new runs into ``job_runs`` and return the inserted count.

    Job names and creators come from the ``jobs`` argument, falling back to the stored ``jobs``
    table and then to the full run timeline.
    """
    if jobs is None and warehouse.table("jobs").exists():
        jobs = warehouse.read("jobs")

    def extract(timeline: DataFrame) -> DataFrame:
        return telemetry.extract_job_runs(timeline, window, tenant, jobs)

    return _ingest_log(
        inputs, warehouse, "job_runs", "run_id", window, extract, spans_windows=True
    )


def ingest_query_history(
    inputs: Inputs,
    warehouse: Warehouse,
    window: DateWindow,
    tenant: str | None = None,
    warehouse_id: str | None = None,
) -> int | None:
    """Insert the window's new statements into ``query_history`` and return the inserted count."""

    def extract(history: DataFrame) -> DataFrame:
        return telemetry.extract_warehouse_statements(
            history, window, tenant, warehouse_id
        )

    return _ingest_log(
        inputs, warehouse, "query_history", "statement_id", window, extract
    )


def run_telemetry(
    inputs: Inputs,
    warehouse: Warehouse,
    as_of: datetime,
    *,
    start: date | None = None,
    end: date | None = None,
    tenant: str | None = None,
    prices: DataFrame | None = None,
) -> dict[str, bool]:
    """Ingest the logs, overwrite the window's summary tables and return each log's availability.

    The summary tables are ``daily_compute_cost``, ``job_reliability``, ``warehouse_utilization``
    and ``operational_kpis``. The window defaults to the run date and the preceding 30 days.
    ``prices`` defaults to the ``list_prices`` input, if present. Missing logs are skipped, but a
    log with a missing column fails the job.
    """
    trailing_window = DateWindow.ending(end or as_of)
    window = DateWindow(start or trailing_window.start, trailing_window.end)
    if prices is None and inputs.has("list_prices"):
        prices = inputs.read("list_prices")
    availability = {source: inputs.has(source) for source in LOG_SCHEMAS}
    log.info("Telemetry sources available: %s", availability)

    def build_daily_cost() -> DataFrame:
        ingest_compute_usage(inputs, warehouse, window, tenant)
        records = _read_loads_since(warehouse, "compute_usage", window)
        daily_usage = telemetry.aggregate_daily_compute_usage(
            records.filter(window.has_date("usage_date"))
        )
        return warehouse.store(
            "daily_compute_cost", telemetry.price_usage(daily_usage, prices)
        )

    def build_reliability() -> DataFrame:
        sync_jobs(inputs, warehouse)
        ingest_job_runs(inputs, warehouse, window, tenant)
        runs = _read_loads_since(warehouse, "job_runs", trailing_window)
        return warehouse.store(
            "job_reliability", telemetry.job_reliability(runs, trailing_window)
        )

    def build_utilization() -> DataFrame:
        ingest_query_history(inputs, warehouse, window, tenant)
        statements = _read_loads_since(warehouse, "query_history", window)
        hourly = telemetry.compute_hourly_utilization(
            statements.filter(window.has_instant("start_time"))
        )
        return warehouse.store("warehouse_utilization", hourly)

    daily_cost, reliability, utilization = run_concurrently(
        inputs.spark, build_daily_cost, build_reliability, build_utilization
    )
    runs = _read_loads_since(warehouse, "job_runs", window)
    kpis = telemetry.compute_daily_kpis(
        daily_cost, runs, reliability, utilization, window
    )
    warehouse.table("operational_kpis").replace(kpis)
    return availability


def _ingest_log(
    inputs: Inputs,
    warehouse: Warehouse,
    log_name: str,
    key_column: str,
    window: DateWindow,
    extract: Callable[[DataFrame], DataFrame],
    spans_windows: bool = False,
) -> int | None:
    """Ingest one log with an insert-only merge, setting ``load_date`` to the window's end date.

    Raises ``MissingColumnError`` before writing any rows if the log is missing a column. The
    resulting nulls would otherwise be permanent, because later loads never update existing rows.
    """
    table = warehouse.table(log_name)
    table.create(LOG_SCHEMAS[log_name], ["load_date"])
    if not inputs.has(log_name):
        log.warning(
            "Skipping %s: there is nothing at %s", log_name, inputs.path(log_name)
        )
        return None
    time_column = TIME_COLUMNS[log_name]
    inputs.require_columns_in_files(
        log_name, among=f"{time_column} IS NULL OR {window.has_instant(time_column)}"
    )
    records = extract(inputs.read(log_name)).withColumn("load_date", F.lit(window.end))
    return table.insert_new(
        records,
        [key_column],
        among="true" if spans_windows else _load_date_predicate(window),
    )


def _read_loads_since(
    warehouse: Warehouse, table_name: str, window: DateWindow
) -> DataFrame:
    return warehouse.read(table_name).filter(_load_date_predicate(window))


def _load_date_predicate(window: DateWindow) -> str:
    """Return a predicate that prunes partitions loaded before the window starts.

    This is safe because a row's ``load_date`` is never earlier than its event date.
    """
    return f"load_date >= DATE '{window.start}'"
