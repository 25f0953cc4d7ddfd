"""Audit reports for assistant sessions: callers, denied calls and write operations."""

from pyspark.sql import DataFrame

from billwright.functions.columns import aliased_columns

_SESSION_KEY = "struct(user_email, session_id)"


def build_session_calls(verified_calls: DataFrame, *audits: DataFrame) -> DataFrame:
    """Return each verified call with its user, its session and whether any audit ``denied`` it.

    Calls without a valid identity have a null user and session, regardless of their envelope's claims.
    """
    calls = verified_calls.selectExpr(
        "call_id",
        "logged_at",
        "identity.user_email",
        "identity.session_id",
        "false AS denied",
    )
    for audit in audits:
        audited_calls = calls.join(audit.select("call_id", "decision"), "call_id")
        calls = audited_calls.select(
            *calls.columns[:-1],
            *aliased_columns(denied="denied OR decision != 'ALLOW'"),
        )
    return calls


def get_audited_operations(
    audit_trail: DataFrame, confirmed_commands: DataFrame
) -> DataFrame:
    """Return each command in the audit trail with its current outcome and confirming call."""
    outcome_aggs = aliased_columns(
        succeeded="any(result_status = 'SUCCESS')",
        failed="any(result_status = 'FAILED')",
    )
    operations = (
        audit_trail.filter("operation_id IS NOT NULL")
        .groupBy("operation_id")
        .agg(*outcome_aggs)
    )
    confirmations = confirmed_commands.selectExpr(
        "command_id AS operation_id", "decided_call_id AS call_id"
    )
    return operations.join(confirmations, "operation_id", "left")


def review_sessions(calls: DataFrame, operations: DataFrame) -> DataFrame:
    """Summarize activity per user and session, with one null-keyed row for unattributed activity.

    An operation is attributed to the session of the call that confirmed it. ``denied_writes``
    counts operations that succeeded even though their confirming or staging call was denied.
    """
    call_stats = calls.groupBy(*aliased_columns(session=_SESSION_KEY)).agg(
        *aliased_columns(
            call_count="count(*)",
            first_call_at="min(logged_at)",
            last_call_at="max(logged_at)",
            denied_calls="count_if(denied)",
        )
    )
    staging_calls = calls.selectExpr(
        "call_id AS operation_id", "denied AS staging_denied"
    )
    write_stats = (
        operations.join(staging_calls, "operation_id", "left")
        .join(calls, "call_id", "left")
        .groupBy(*aliased_columns(session=_SESSION_KEY))
        .agg(
            *aliased_columns(
                operation_ids="sort_array(collect_list(operation_id))",
                successful_writes="count_if(succeeded)",
                failed_writes="count_if(failed)",
                denied_writes="count_if(succeeded AND (denied OR staging_denied))",
            )
        )
    )
    return (
        call_stats.join(write_stats, "session", "full_outer")
        .fillna(0)
        .selectExpr(
            "session.*",
            *call_stats.columns[1:],
            "coalesce(operation_ids, array()) AS operation_ids",
            *write_stats.columns[2:],
        )
    )
