"""Storage format for streaming usage totals, shared by the running and closing charges."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from billwright.operators.estimates import PLAN_TERMS
from billwright.sources.change_log import ChangeLog

BatchSink = Callable[[DataFrame, int], None]

# Usage is attributed to the customer and plan terms in effect when it occurred. If a device's owner
# or plan changes mid-month, later events are aggregated into a separate total.
ACCOUNT_COLUMNS = ("customer_id", "device_id", *PLAN_TERMS)
TOTAL_KEY = (*ACCOUNT_COLUMNS, "event_month")
# Event counts never decrease. A replayed total has the same count, so the earlier batch is kept.
MOST_EVENTS_FIRST = ("-event_count", "batch_id")


def make_change_log_sink(change_log: ChangeLog, compact_every: int) -> BatchSink:
    """Return a sink that appends updated totals and compacts every ``compact_every`` batches."""
    change_log.table.repair()
    next_batch_id = None if change_log.table.exists() else 0

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal next_batch_id
        is_new = next_batch_id is not None and batch_id >= next_batch_id
        next_batch_id = max(next_batch_id or 0, batch_id + 1)
        change_log.append(batch_df, batch_id, may_be_replay=not is_new)
        if (batch_id + 1) % compact_every == 0:
            change_log.compact(since_batch=batch_id + 1 - compact_every)

    return write_batch
