"""Resolve commands by replaying the log of staged, confirmed and cancelled writes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.functions.text import parse_id
from billwright.operators.identity import verify_calls
from billwright.operators.relational import with_next_value

ACKNOWLEDGE = "acknowledge_anomaly"
CREATE_DISPUTE = "create_dispute"
UPDATE_DISPUTE = "update_dispute_status"
ACTIONS = (ACKNOWLEDGE, CREATE_DISPUTE, UPDATE_DISPUTE)

# Actor name recorded for changes made by the assistant.
AGENT = "agent"

TOKEN_TTL = timedelta(minutes=10)
_IS_WRITE = "token IS NOT NULL AND tool_name IN ('stage', 'confirm', 'cancel')"


def resolve_commands(
    calls: DataFrame, signing_key: bytes, ttl: timedelta = TOKEN_TTL
) -> DataFrame:
    """Return one row per staged write, with its ``outcome`` and the call that resolved it.

    The next call with the same token sets the outcome if it arrives within the TTL: ``CANCELLED``
    for a cancel, ``REPLACED`` for another stage and ``CONFIRMED`` for a confirm. Otherwise it is
    ``UNCONFIRMED``. A confirm without a valid identity is ignored and does not consume the token.

    Calls for a heavily reused token are spread across tasks, even if they share a timestamp.
    """
    writes = calls.filter(_IS_WRITE)
    # Only confirm calls need an identity, so skip parsing the other envelopes.
    to_verify = writes.withColumn(
        "request_context", F.expr("IF(tool_name = 'confirm', request_context, NULL)")
    )
    return _resolve_staged_writes(
        verify_calls(to_verify, signing_key), ttl, profile=writes
    )


def resolve_verified_commands(
    verified_calls: DataFrame, ttl: timedelta = TOKEN_TTL
) -> DataFrame:
    """Like :func:`resolve_commands`, but for stored calls whose identities are already verified."""
    writes = verified_calls.filter(_IS_WRITE)
    return _resolve_staged_writes(writes, ttl, profile=writes)


def get_confirmed_commands(resolved_commands: DataFrame) -> DataFrame:
    """Return confirmed commands, with ``customer_id`` parsed as a number (null if invalid)."""
    return resolved_commands.filter("outcome = 'CONFIRMED'").withColumn(
        "customer_id", F.expr(parse_id("customer_id"))
    )


def extract_acknowledgements(commands: DataFrame) -> DataFrame:
    """Extract anomaly acknowledgements from confirmed commands."""
    return commands.filter(f"action = '{ACKNOWLEDGE}'").selectExpr(
        "target_id AS anomaly_id",
        f"'{AGENT}' AS acknowledged_by",
        "decided_at AS acknowledged_at",
        "coalesce(reason, '') AS acknowledgement_reason",
        "decided_call_id AS sequence",
    )


def _resolve_staged_writes(
    writes: DataFrame, ttl: timedelta, profile: DataFrame
) -> DataFrame:
    ttl_micros = ttl // timedelta(microseconds=1)
    eligible_calls = writes.filter("tool_name != 'confirm' OR status = 'valid'")
    call_struct = "struct(call_id, logged_at, tool_name, identity)"
    within_ttl = (
        f"unix_micros(following.logged_at) - unix_micros(logged_at) <= {ttl_micros}"
    )
    outcome_expr = """
        CASE decider.tool_name
            WHEN 'confirm' THEN 'CONFIRMED'
            WHEN 'cancel' THEN 'CANCELLED'
            WHEN 'stage' THEN 'REPLACED'
            ELSE 'UNCONFIRMED' END
    """
    return (
        with_next_value(
            eligible_calls,
            "token",
            ["logged_at", "call_id"],
            call_struct,
            profile=profile,
        )
        .filter("tool_name = 'stage'")
        .select("*", *aliased_columns(decider=f"IF({within_ttl}, following, NULL)"))
        .selectExpr(
            "call_id AS command_id",
            "logged_at AS staged_at",
            "action",
            "target_id",
            "customer_id",
            "reason",
            f"{outcome_expr} AS outcome",
            "decider.call_id AS decided_call_id",
            "decider.logged_at AS decided_at",
            "decider.identity AS identity",
        )
    )
