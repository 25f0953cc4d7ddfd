"""The daily workflow."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.errors import ConfigurationError
from billwright.functions.dates import to_utc
from billwright.operators.anomalies import Thresholds
from billwright.plans import finance, invoicing, monitoring, telemetry, writeback
from billwright.sources import erp
from billwright.sources.inputs import Inputs
from billwright.sources.schemas import create_literal_df
from billwright.sources.scratch import scratch_scope
from billwright.sources.tables import Warehouse

log = logging.getLogger(__name__)

TASKS = ("invoices", "anomalies", "alerts", "telemetry", "finance", "dispute_aging")
REQUIRED_INPUTS = (*invoicing.INVOICING_INPUTS, *erp.REQUIRED_FEEDS, "disputes")
RESULT_TABLES = (
    "monthly_invoices",
    "anomalies",
    "alerts",
    "daily_compute_cost",
    "job_reliability",
    "warehouse_utilization",
    "operational_kpis",
    "revenue_attribution",
    "finance_summary",
    "disputes",
    "write_audit",
)
_PROGRESS_SCHEMA = "step BIGINT, run STRING, task STRING"


def run_daily(
    inputs: Inputs,
    warehouse: Warehouse,
    as_of: datetime,
    *,
    thresholds: Thresholds = Thresholds(),
    prices: DataFrame | None = None,
    stop_after: str | None = None,
) -> list[str]:
    """Run the daily tasks in order and return the names of those that ran.

    Each task reads the stored output of upstream tasks. An incomplete run with the same inputs and
    ``as_of`` resumes after its last completed task. Otherwise all tasks run; they are idempotent,
    so a rerun adds no alert or audit rows.
    """
    if stop_after not in (None, *TASKS):
        raise ConfigurationError(
            f"{stop_after!r} is not one of the tasks {', '.join(TASKS)}"
        )
    inputs.require_columns(*REQUIRED_INPUTS)

    def reconcile_revenue() -> None:
        invoices = warehouse.read("monthly_invoices")
        customers = warehouse.read("customers")
        finance.run_finance(
            erp.file_feeds(inputs), invoices, customers, warehouse, as_of
        )

    def run_dispute_aging() -> None:
        writeback.import_disputes(warehouse, inputs.read("disputes"))
        writeback.escalate_overdue_disputes(warehouse, as_of)

    task_handlers = {
        "invoices": lambda: invoicing.update_invoices(inputs, warehouse),
        "anomalies": lambda: monitoring.score_invoices(warehouse, as_of, thresholds),
        "alerts": lambda: monitoring.dispatch_alerts(warehouse, as_of),
        "telemetry": lambda: telemetry.run_telemetry(
            inputs, warehouse, as_of, prices=prices
        ),
        "finance": reconcile_revenue,
        "dispute_aging": run_dispute_aging,
    }

    progress_table = warehouse.table("daily_progress")
    progress_table.create(_PROGRESS_SCHEMA)
    run_id = f"{to_utc(as_of).isoformat()} {inputs.folder}"
    checkpoint = progress_table.read().orderBy(F.desc("step")).first()
    should_resume = (
        checkpoint is not None
        and checkpoint.run == run_id
        and checkpoint.task != TASKS[-1]
    )
    start_index = TASKS.index(checkpoint.task) + 1 if should_resume else 0
    tasks_to_run = list(TASKS[start_index : TASKS.index(stop_after or TASKS[-1]) + 1])
    for step, task in enumerate(
        tasks_to_run, start=checkpoint.step + 1 if checkpoint else 0
    ):
        log.info("Running the task %s", task)
        with scratch_scope(warehouse.spark):
            task_handlers[task]()
        progress_table.append(
            create_literal_df(warehouse.spark, [(step, run_id, task)], _PROGRESS_SCHEMA)
        )
    return tasks_to_run


def count_stored_rows(
    warehouse: Warehouse, tables: Sequence[str] = RESULT_TABLES
) -> DataFrame:
    """Return the row count of each table, as read back from storage."""
    counts = (
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"), F.expr("count(*) AS row_count")
        )
        for name in tables
    )
    return reduce(DataFrame.unionByName, counts)
