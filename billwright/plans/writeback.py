"""Write-back jobs that update stored anomalies and disputes, with an audit trail.

A table and the audit log cannot be updated atomically, so an audited job appends its intents,
updates the table and then appends the outcomes. Each of the three steps is idempotent.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.operators import anomalies, audit, disputes
from billwright.operators.commands import ACKNOWLEDGE, extract_acknowledgements
from billwright.operators.joins import lookup_join
from billwright.session import run_concurrently
from billwright.sources.schemas import conform_to_schema
from billwright.sources.scratch import materialize
from billwright.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

_IS_DISPUTE_COMMAND = f"action IS DISTINCT FROM '{ACKNOWLEDGE}'"


def import_disputes(warehouse: Warehouse, incoming: DataFrame) -> int:
    """Upsert all rows of new and changed disputes into ``disputes`` and return the row count.

    A dispute has changed if the source updated it after both its last import and the last command
    that set its status. Its existing rows are then replaced. Age-based escalations are ignored in
    this comparison because they only indicate inactivity: a closure that predates an escalation
    takes precedence no matter how late it arrives.
    """
    table = warehouse.table("disputes")
    schema = disputes.DISPUTE_SCHEMA
    table.create(schema)
    incoming = incoming.withColumn("source_updated_at", F.col("updated_at"))
    if table.read().isEmpty():
        return table.append(incoming)

    def get_latest_timestamps(
        df: DataFrame, alias: str, timestamp_expr: str
    ) -> DataFrame:
        return df.groupBy("dispute_id").agg(
            *aliased_columns(**{alias: f"max({timestamp_expr})"})
        )

    last_change_expr = (
        "greatest(coalesce(source_updated_at, updated_at), status_decision.decided_at)"
    )
    changes = materialize(
        get_latest_timestamps(incoming, "delivered", "updated_at")
        .join(
            get_latest_timestamps(table.read(), "stored", last_change_expr),
            "dispute_id",
            "left",
        )
        .filter("stored IS NULL OR delivered > stored")
    )
    upsert_ids = changes.select("dispute_id")
    upserts = lookup_join(
        conform_to_schema(incoming, schema), upsert_ids, ["dispute_id"], "left_semi"
    )
    if changes.filter("stored IS NOT NULL").isEmpty():
        return table.append(upserts)
    table.update(
        lambda existing: lookup_join(
            existing, upsert_ids, ["dispute_id"], "left_anti"
        ).unionByName(upserts, allowMissingColumns=True)
    )
    return upserts.count()


def acknowledge_anomalies(warehouse: Warehouse, commands: DataFrame) -> None:
    """Record confirmed acknowledgements in ``anomalies``, adding its review columns if absent."""
    table = warehouse.table("anomalies")
    table.add_columns(anomalies.REVIEW_SCHEMA)
    table.update(
        lambda existing: anomalies.apply_acknowledgements(
            existing, extract_acknowledgements(commands)
        )
    )


def apply_dispute_commands(warehouse: Warehouse, commands: DataFrame) -> int:
    """Apply confirmed commands to ``disputes`` and return the number rejected.

    Rejected commands are written to ``rejected_commands`` with the reason. ``commands`` is
    evaluated several times, so pass a stored or materialized DataFrame.
    """
    table = warehouse.table("disputes")
    table.create(disputes.DISPUTE_SCHEMA)
    validated_commands = disputes.validate_commands(
        commands.filter(_IS_DISPUTE_COMMAND), table.read()
    )
    rejected_count, valid_count = validated_commands.selectExpr(
        "count(error_detail)", "count_if(error_detail IS NULL)"
    ).first()
    rejected_commands = validated_commands.filter("error_detail IS NOT NULL").drop(
        "identity"
    )
    rejected_table = warehouse.table("rejected_commands")
    if not rejected_table.exists():
        rejected_table.overwrite(rejected_commands)
    elif rejected_count:
        rejected_table.insert_new(rejected_commands, ["command_id"])
    if valid_count:
        table.update(lambda existing: disputes.apply_commands(existing, commands))
    if rejected_count:
        log.warning(
            "%d commands could not be applied; see the table rejected_commands",
            rejected_count,
        )
    return rejected_count


def apply_audited_commands(
    warehouse: Warehouse, commands: DataFrame, principal: str = audit.DEFAULT_PRINCIPAL
) -> int:
    """Apply confirmed commands that have no outcome in ``write_audit`` and return their count.

    If a table write fails, the intents remain pending and the next run completes them.
    """
    audit_table = _get_audit_table(warehouse)
    outcomes = audit_table.read().filter(
        "result_status != 'PENDING' AND operation_id IS NOT NULL"
    )
    pending_commands = materialize(
        commands.join(
            outcomes.selectExpr("operation_id AS command_id"), "command_id", "left_anti"
        )
    )
    pending_count, has_acknowledgements = pending_commands.selectExpr(
        "count(*)", f"any(action = '{ACKNOWLEDGE}')"
    ).first()
    if not pending_count:
        return 0
    audit_table.insert_new(
        audit.build_command_intents(pending_commands, principal), ["audit_id"]
    )
    steps = [
        apply_dispute_commands,
        *([acknowledge_anomalies] if has_acknowledgements else []),
    ]
    run_concurrently(
        warehouse.spark, *(partial(step, warehouse, pending_commands) for step in steps)
    )
    validated_commands = disputes.validate_commands(
        pending_commands,
        warehouse.read("disputes"),
        warehouse.read("anomalies") if has_acknowledgements else None,
    )
    return audit_table.append(audit.command_outcomes(validated_commands, principal))


def run_dispute_job(
    warehouse: Warehouse, as_of: datetime, commands: DataFrame, max_age_days: float = 5
) -> tuple[int, int]:
    """Apply dispute commands, then escalate overdue disputes, and return both counts.

    A status command overrides an existing escalation, even one made after the command was decided,
    and a reopened dispute can be escalated again. Acknowledgements are left to the job that handles
    anomalies. Reruns are idempotent, including after a partial run.
    """
    command_count = apply_audited_commands(
        warehouse, commands.filter(_IS_DISPUTE_COMMAND)
    )
    return command_count, escalate_overdue_disputes(warehouse, as_of, max_age_days)


def escalate_overdue_disputes(
    warehouse: Warehouse, as_of: datetime, max_age_days: float = 5
) -> int:
    """Escalate stored disputes pending for more than ``max_age_days`` and return their count."""
    table = warehouse.table("disputes")
    audit_table = _get_audit_table(warehouse)

    def read_escalations() -> DataFrame:
        return audit_table.read().filter(f"action_type = '{audit.ESCALATION_ACTION}'")

    def record_outcomes(error_detail: str | None) -> None:
        pending_intents = audit.unanswered_intents(read_escalations())
        audit_table.append(
            audit.build_outcomes(
                pending_intents.withColumn("error_detail", F.lit(error_detail))
            )
        )

    overdue = disputes.get_overdue_disputes(table.read(), as_of, max_age_days)
    overdue_count, failure_count = run_concurrently(
        warehouse.spark,
        overdue.count,
        read_escalations().filter("result_status = 'FAILED'").count,
    )
    if overdue_count:
        audit_table.insert_new(
            audit.build_escalation_intents(overdue, as_of, attempt=failure_count),
            ["audit_id"],
        )
        try:
            table.update(
                lambda existing: disputes.escalate_disputes(
                    existing, as_of, max_age_days
                )
            )
        except Exception as error:
            record_outcomes(
                f"the disputes could not be written: {type(error).__name__}"
            )
            raise
    record_outcomes(None)
    log.info("Escalated %d disputes", overdue_count)
    return overdue_count


def _get_audit_table(warehouse: Warehouse) -> Table:
    table = warehouse.table("write_audit")
    table.create(audit.AUDIT_SCHEMA)
    return table
