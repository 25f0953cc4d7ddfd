"""Create, update, escalate and summarize billing disputes.

Disputes have no enforced unique key. Duplicate rows are allowed and processed independently.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.functions.dates import to_utc, timestamp_literal
from billwright.functions.money import sum_or_zero
from billwright.operators.commands import (
    ACKNOWLEDGE,
    AGENT,
    CREATE_DISPUTE,
    UPDATE_DISPUTE,
)
from billwright.operators.joins import lookup_join
from billwright.operators.relational import update_where, with_grand_total

# The last four columns are job metadata: the command that created the dispute, the decision that
# last set its status (which makes replays idempotent), when it was last escalated as overdue, and
# the source ``updated_at`` from its most recent import.
DISPUTE_SCHEMA = """
    dispute_id STRING NOT NULL, customer_id BIGINT NOT NULL, anomaly_id STRING, event_month STRING,
    dispute_type STRING NOT NULL, status STRING NOT NULL, description STRING NOT NULL,
    resolution_notes STRING, disputed_amount_usd DECIMAL(18, 2), resolved_amount_usd DECIMAL(18, 2),
    created_by STRING NOT NULL, created_at TIMESTAMP NOT NULL, updated_at TIMESTAMP NOT NULL,
    resolved_at TIMESTAMP, assigned_to STRING,
    command_id BIGINT, status_decision STRUCT<decided_at: TIMESTAMP, decided_call_id: BIGINT>,
    escalated_at TIMESTAMP, source_updated_at TIMESTAMP
"""

PENDING_STATUSES = ("OPEN", "UNDER_REVIEW")
SETTLED_STATUSES = ("RESOLVED_CREDIT", "RESOLVED_NO_ACTION", "CLOSED")
STATUSES = (*PENDING_STATUSES, "ESCALATED", *SETTLED_STATUSES)

# Treat unrecognised statuses as open so that a typo cannot hide a dispute from reports.
IS_OPEN = f"status NOT IN {SETTLED_STATUSES}"


def apply_commands(disputes: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply confirmed create and status update commands to disputes. This is idempotent."""
    inserts = build_new_disputes(commands).join(
        get_distinct_dispute_ids(disputes), "dispute_id", "left_anti"
    )
    all_disputes = disputes.unionByName(inserts, allowMissingColumns=True)
    latest_updates = (
        commands.filter(f"action = '{UPDATE_DISPUTE}' AND reason IN {STATUSES}")
        .groupBy(*aliased_columns(dispute_id="target_id"))
        .agg(
            *aliased_columns(
                latest="max(struct(struct(decided_at, decided_call_id) AS decision, reason))"
            )
        )
    )
    return update_where(
        lookup_join(
            all_disputes, latest_updates, ["dispute_id"], "left", profile=disputes
        ),
        "latest IS NOT NULL AND coalesce(latest.decision > status_decision, true)",
        status="latest.reason",
        updated_at="latest.decision.decided_at",
        status_decision="latest.decision",
    ).drop("latest")


def build_new_disputes(commands: DataFrame) -> DataFrame:
    """Build disputes from confirmed create commands, deriving each id from its command."""
    digest = "sha2(concat(command_id, '@', unix_micros(staged_at)), 256)"
    return commands.filter(
        f"action = '{CREATE_DISPUTE}' AND customer_id IS NOT NULL"
    ).selectExpr(
        f"concat('DSP-', left({digest}, 32)) AS dispute_id",
        "command_id",
        "customer_id",
        "'AGENT_CREATED' AS dispute_type",
        "'OPEN' AS status",
        "coalesce(reason, '') AS description",
        f"'{AGENT}' AS created_by",
        "decided_at AS created_at",
        "decided_at AS updated_at",
    )


def get_distinct_dispute_ids(disputes: DataFrame) -> DataFrame:
    """Return the distinct dispute ids."""
    return disputes.select("dispute_id").distinct()


def validate_commands(
    commands: DataFrame,
    disputes: DataFrame,
    anomalies: DataFrame | None = None,
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add ``error_detail`` to confirmed commands: the validation error, or null if valid.

    ``profile`` is a cheap DataFrame with the same target distribution, used to detect hot keys.
    """
    targets = disputes.selectExpr(
        f"'{UPDATE_DISPUTE}' AS action", "dispute_id AS target_id"
    )
    if anomalies is not None:
        targets = targets.union(anomalies.selectExpr(f"'{ACKNOWLEDGE}'", "anomaly_id"))
    existing_targets = targets.distinct().withColumn("target_exists", F.lit(True))
    error_expr = f"""
        CASE WHEN action = '{CREATE_DISPUTE}'
                 THEN IF(customer_id IS NULL, 'the customer id is not a number', NULL)
             WHEN action IS NULL OR action NOT IN ('{ACKNOWLEDGE}', '{UPDATE_DISPUTE}')
                 THEN 'the action is unknown'
             WHEN target_exists IS NULL THEN 'the target does not exist'
             WHEN action = '{UPDATE_DISPUTE}' AND (reason IS NULL OR reason NOT IN {STATUSES})
                 THEN 'the status is not allowed' END
    """
    joined = lookup_join(
        commands, existing_targets, ["action", "target_id"], "left", profile=profile
    )
    return joined.select(*commands.columns, *aliased_columns(error_detail=error_expr))


def is_overdue(as_of: datetime, days: float = 5) -> str:
    """Return a SQL predicate matching pending disputes strictly older than ``days``."""
    return f"(status IN {PENDING_STATUSES} AND {_older_than(days, as_of)})"


def get_overdue_disputes(
    disputes: DataFrame, as_of: datetime, days: float = 5
) -> DataFrame:
    """Return the disputes that the ageing job would escalate."""
    return disputes.filter(is_overdue(as_of, days))


def escalate_disputes(
    disputes: DataFrame, as_of: datetime, days: float = 5
) -> DataFrame:
    """Return all disputes, with overdue ones marked ``ESCALATED`` at ``as_of``."""
    as_of_ts = timestamp_literal(as_of)
    return update_where(
        disputes,
        is_overdue(as_of, days),
        status="'ESCALATED'",
        updated_at=as_of_ts,
        escalated_at=as_of_ts,
    )


def summarize_open_disputes(disputes: DataFrame) -> DataFrame:
    """Aggregate the count and amount of open disputes by type, with a grand total."""
    by_type = (
        disputes.filter(IS_OPEN)
        .groupBy("dispute_type")
        .agg(
            *aliased_columns(
                dispute_count="count(*)",
                disputed_usd=sum_or_zero("disputed_amount_usd"),
            )
        )
    )
    return with_grand_total(by_type, "dispute_type", "type")


def summarize_aged_disputes(
    disputes: DataFrame, as_of: datetime, days: float = 7
) -> DataFrame:
    """Aggregate open disputes strictly older than ``days`` by customer."""
    return (
        disputes.filter(f"{IS_OPEN} AND {_older_than(days, as_of)}")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                aged_count="count(*)",
                oldest_created_at="min(created_at)",
                disputed_usd=sum_or_zero("disputed_amount_usd"),
            )
        )
    )


def _older_than(days: float, as_of: datetime) -> str:
    return f"created_at < {timestamp_literal(to_utc(as_of) - timedelta(days=days))}"
