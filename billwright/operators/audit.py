"""Build records for the append-only write audit log.

Every write logs an intent row (``PENDING``) before it runs and an outcome row (``SUCCESS`` or
``FAILED``) afterwards. Their ids, ``<operation>:intent`` and ``<operation>:outcome``, are derived
from the data being written, so a restarted job can detect missing rows. An intent left without an
outcome indicates a crash.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.functions.dates import timestamp_literal
from billwright.operators.commands import ACKNOWLEDGE, ACTIONS, AGENT, UPDATE_DISPUTE
from billwright.operators.relational import number_duplicates, update_where

AUDIT_SCHEMA = """
    audit_id STRING NOT NULL, operation_id BIGINT, result_status STRING NOT NULL,
    action_type STRING NOT NULL, target_table STRING NOT NULL, target_record_id STRING,
    customer_id BIGINT, executed_at TIMESTAMP NOT NULL, executed_by STRING NOT NULL,
    payload_json STRING, error_detail STRING,
    initiating_user STRING, user_groups ARRAY<STRING>, persona STRING, session_id STRING,
    request_id STRING, executing_principal STRING, identity_degraded BOOLEAN
"""
ESCALATION_ACTION = "AUTO_ESCALATE"
DEFAULT_PRINCIPAL = "billing-agent-sp"

# The only columns that differ between an intent row and its outcome row.
_OUTCOME_EXPRS = {
    "audit_id": "replace(audit_id, ':intent', ':outcome')",
    "result_status": "IF(error_detail IS NULL, 'SUCCESS', 'FAILED')",
}


def build_command_intents(
    commands: DataFrame, principal: str = DEFAULT_PRINCIPAL
) -> DataFrame:
    """Build an intent row per confirmed command with a known action, recording who confirmed it."""
    return _build_command_audit_rows(commands, principal)


def command_outcomes(
    validated_commands: DataFrame, principal: str = DEFAULT_PRINCIPAL
) -> DataFrame:
    """Build an outcome row per command with a known action, ``FAILED`` if ``error_detail`` is set."""
    return build_outcomes(
        _build_command_audit_rows(validated_commands, principal, "error_detail")
    )


def build_escalation_intents(
    overdue: DataFrame, as_of: datetime, attempt: int = 0
) -> DataFrame:
    """Build an escalation intent row for each overdue dispute row, including duplicates.

    The ids are independent of the run time, so a later run can resume a crashed run's intents.
    Use a new ``attempt`` after a recorded failure.
    """
    versions = overdue.selectExpr(
        "dispute_id",
        "customer_id",
        "status",
        "unix_micros(created_at) AS created",
        "unix_micros(updated_at) AS updated",
        "unix_micros(escalated_at) AS last_escalated",
        f"{attempt:d} AS attempt",
    )
    return number_duplicates(versions).selectExpr(
        "concat('escalation-', left(sha2(to_json(struct(*)), 256), 32), ':intent') AS audit_id",
        "'PENDING' AS result_status",
        f"'{ESCALATION_ACTION}' AS action_type",
        "'disputes' AS target_table",
        "dispute_id AS target_record_id",
        "customer_id",
        f"{timestamp_literal(as_of)} AS executed_at",
        "'dispute_aging' AS executed_by",
        "to_json(struct(status AS previous_status)) AS payload_json",
    )


def unanswered_intents(audit: DataFrame) -> DataFrame:
    """Return intent rows with no outcome, meaning the write is in progress or was interrupted."""
    completed_intent_ids = audit.filter("result_status != 'PENDING'").select(
        *aliased_columns(audit_id="replace(audit_id, ':outcome', ':intent')")
    )
    intents = audit.filter(
        "result_status = 'PENDING' AND endswith(audit_id, ':intent')"
    )
    return intents.join(completed_intent_ids, "audit_id", "left_anti")


def summarize_dispute_activity(audit: DataFrame) -> DataFrame:
    """Count successful ``status_commands`` and ``escalations`` per ``dispute_id``."""
    return (
        audit.filter("target_table = 'disputes' AND result_status = 'SUCCESS'")
        .groupBy(*aliased_columns(dispute_id="target_record_id"))
        .agg(
            *aliased_columns(
                status_commands=f"count_if(action_type = '{UPDATE_DISPUTE}')",
                escalations=f"count_if(action_type = '{ESCALATION_ACTION}')",
            )
        )
    )


def build_outcomes(intents: DataFrame) -> DataFrame:
    """Convert intent rows to outcome rows, marking those with an ``error_detail`` as ``FAILED``."""
    return update_where(intents, "true", **_OUTCOME_EXPRS)


def _build_command_audit_rows(
    commands: DataFrame, principal: str, *extra_columns: str
) -> DataFrame:
    audit_rows = commands.filter(f"action IN {ACTIONS}").selectExpr(
        "concat('command-', command_id, ':intent') AS audit_id",
        "command_id AS operation_id",
        "'PENDING' AS result_status",
        "action AS action_type",
        f"IF(action = '{ACKNOWLEDGE}', 'anomalies', 'disputes') AS target_table",
        "target_id AS target_record_id",
        "customer_id",
        "decided_at AS executed_at",
        f"'{AGENT}' AS executed_by",
        "to_json(struct(reason)) AS payload_json",
        "identity.user_email AS initiating_user",
        "identity.user_groups",
        "identity.persona",
        "identity.session_id",
        "identity.request_id",
        "identity.user_email = 'UNKNOWN' AS identity_degraded",
        *extra_columns,
    )
    return audit_rows.withColumn("executing_principal", F.lit(principal))
