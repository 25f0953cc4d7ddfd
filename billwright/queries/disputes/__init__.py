"""Queries for confirmed write commands, disputes and the audit trail."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from billwright.functions.dates import timestamp_literal
from billwright.operators import audit, disputes
from billwright.operators.anomalies import ACKNOWLEDGEMENT_COLUMNS
from billwright.operators.joins import lookup_join
from billwright.plans import writeback
from billwright.queries.settings import (
    RUN_TIME,
    build_audited_warehouse,
    get_derived_tables,
)
from billwright.session import run_concurrently
from billwright.sources.inputs import Inputs
from billwright.sources.scratch import materialize
from billwright.sources.tables import Warehouse, create_scratch_warehouse


def confirmed_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged command with its outcome and the user who confirmed it."""
    decided_commands = get_derived_tables(spark, data_dir).decided_commands
    return decided_commands.selectExpr("* EXCEPT (identity)", "identity.user_email")


def rejected_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed commands that fail validation, with the rejection reason."""
    validated_commands = get_derived_tables(spark, data_dir).judged_commands
    return validated_commands.filter("error_detail IS NOT NULL").select(
        "command_id", "action", "target_id", "decided_at", "error_detail"
    )


def acknowledge_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply confirmed acknowledgements and return the stored anomalies."""
    tables = get_derived_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.table("anomalies").replace(tables.anomalies)
    writeback.acknowledge_anomalies(warehouse, tables.commands)
    return warehouse.read("anomalies").select(
        "anomaly_id",
        "customer_id",
        "event_month",
        "anomaly_type",
        "total_charges",
        *ACKNOWLEDGEMENT_COLUMNS,
    )


def apply_dispute_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply confirmed commands that open or update disputes and return the stored disputes."""
    warehouse, commands = _prepare_disputes_and_commands(spark, data_dir)
    writeback.apply_dispute_commands(warehouse, commands)
    return warehouse.read("disputes").select(
        "dispute_id",
        "command_id",
        "customer_id",
        "dispute_type",
        "status",
        "description",
        "disputed_amount_usd",
        "created_by",
        "created_at",
        "updated_at",
    )


def write_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all confirmed commands to the stored tables and return the audit log."""
    audit_log = build_audited_warehouse(spark, data_dir).read("write_audit")
    return audit_log.select(
        "audit_id",
        "operation_id",
        "result_status",
        "action_type",
        "target_table",
        "target_record_id",
        "customer_id",
        "executed_at",
        "initiating_user",
        "persona",
        "session_id",
        "request_id",
        "executed_by",
        "executing_principal",
        "identity_degraded",
    )


def overdue_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overdue disputes that the next nightly run will escalate."""
    overdue = disputes.get_overdue_disputes(
        Inputs(spark, data_dir).read("disputes"), RUN_TIME
    )
    return overdue.select(
        "dispute_id", "customer_id", "dispute_type", "status", "created_at"
    )


def escalate_overdue_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the escalation job and return the stored disputes with an ``escalated`` flag."""
    warehouse = create_scratch_warehouse(spark)
    writeback.import_disputes(warehouse, Inputs(spark, data_dir).read("disputes"))
    writeback.escalate_overdue_disputes(warehouse, RUN_TIME)
    return warehouse.read("disputes").selectExpr(
        "dispute_id",
        "customer_id",
        "dispute_type",
        "status",
        "description",
        "created_at",
        "updated_at",
        "escalated_at IS NOT NULL AS escalated",
    )


def dispute_lifecycle_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored disputes with audit activity counts after three runs ten days apart.

    For the first two runs, commands arrive five days after ``decided_at``. The final run processes
    all remaining commands.
    """
    warehouse, pending_commands = _prepare_disputes_and_commands(spark, data_dir)
    for days_back in (20, 10, 0):
        as_of = RUN_TIME - timedelta(days=days_back)
        arrival_predicate = (
            f"decided_at < {timestamp_literal(as_of - timedelta(days=5))}"
            if days_back
            else "true"
        )
        writeback.run_dispute_job(
            warehouse, as_of, pending_commands.filter(arrival_predicate)
        )
        pending_commands = pending_commands.filter(f"NOT {arrival_predicate}")
    activity = audit.summarize_dispute_activity(warehouse.read("write_audit"))
    return lookup_join(
        warehouse.read("disputes"), activity, ["dispute_id"], "left"
    ).selectExpr(
        "IF(command_id IS NULL, dispute_id, NULL) AS given_dispute_id",
        *("command_id", "customer_id", "status", "created_at", "updated_at"),
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("status_commands", "escalations")
        ),
    )


def open_dispute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of open disputes, per type and overall."""
    return disputes.summarize_open_disputes(Inputs(spark, data_dir).read("disputes"))


def aged_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a dispute that has been open for more than seven days."""
    return disputes.summarize_aged_disputes(
        Inputs(spark, data_dir).read("disputes"), RUN_TIME
    )


def _prepare_disputes_and_commands(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    """Import disputes into a scratch warehouse and return it along with the confirmed commands."""
    tables = get_derived_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    commands, _ = run_concurrently(
        spark,
        lambda: materialize(tables.commands),
        lambda: writeback.import_disputes(warehouse, tables.inputs.read("disputes")),
    )
    return warehouse, commands
