"""Aggregate usage events into usage metrics.

The aggregates are exact and additive: merging those of two event sets gives those of their union.
Invoicing, rebilling and streaming all use these aggregates, so their results stay consistent.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.functions.dates import month_key, utc_date, utc_midnight, utc_month
from billwright.functions.money import wide_sum
from billwright.operators.joins import (
    SALT_COLUMN,
    estimate_partition_count,
    fits_broadcast,
    fits_task,
    lookup_join,
)

EVENT_COLUMNS = ("device_id", "event_type", "minutes", "bytes_transferred", "event_ts")
CONTRACT_COLUMNS = ("device_id", "customer_id", "plan_key", "contract_start_dt")

BYTE_METRICS = ("local_bytes", "roaming_bytes")
UNIT_METRICS = (
    "call_mins_roaming",
    "call_mins_international",
    "texts_roaming",
    "texts_international",
)
USAGE_METRICS = (*BYTE_METRICS, *UNIT_METRICS, "event_count", "last_event_ts")
BYTES_PER_MB = 2**20

# Estimated months of usage per contract. It affects only the join strategy, never the result.
_TYPICAL_MONTH_COUNT = 24


def filter_billable_events(
    events: DataFrame,
    pricing: DataFrame,
    join_fn: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Return priced customers' events on or after their contract start date, adding that date.

    If the result is only ever read one device at a time, pass ``DataFrame.join`` as ``join_fn``
    to skip hot key detection.
    """
    contracts = pricing.select("device_id", "contract_start_dt")
    join_fn = join_fn or partial(lookup_join, tasks=estimate_partition_count(events))
    return join_fn(events.select(*EVENT_COLUMNS), contracts, ["device_id"]).filter(
        f"event_ts >= {utc_midnight('contract_start_dt')}"
    )


def with_disposition(
    events: DataFrame, subscribers: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Add each event's ``event_month`` and ``disposition``: ``BILLED`` or the exclusion reason."""
    exclusion_reason = """
        CASE WHEN customer_id IS NULL THEN 'CUSTOMER_DROPPED'
             WHEN plan_key IS NULL THEN 'NO_VALID_PLAN'
             WHEN contract_start_dt IS NULL THEN 'NO_CONTRACT_DATE' END
    """
    disposition = f"""
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN contract_start_dt IS NULL THEN 'UNKNOWN_DEVICE'
             WHEN event_ts IS NULL THEN 'NO_EVENT_TIME'
             WHEN event_ts < {utc_midnight("contract_start_dt")} THEN 'BEFORE_CONTRACT'
             ELSE 'BILLED' END
    """
    plan_keys = plans.selectExpr("plan_key AS plan", "plan_key")
    customer_plans = lookup_join(customers, plan_keys, ["plan"], "left")
    devices = (
        subscribers.select("device_id")
        .distinct()
        .join(customer_plans, "device_id", "left")
        .select(
            "device_id", "contract_start_dt", *aliased_columns(fault=exclusion_reason)
        )
    )
    return lookup_join(events, devices, ["device_id"], "left").select(
        *events.columns,
        *aliased_columns(event_month=utc_month("event_ts"), disposition=disposition),
    )


def aggregate_by_disposition(classified_events: DataFrame) -> DataFrame:
    """Count events and devices and sum minutes and bytes per month and disposition."""
    per_device = classified_events.groupBy(
        "event_month", "disposition", "device_id"
    ).agg(
        *aliased_columns(
            events="count(*)",
            minutes="sum(coalesce(minutes, 0))",
            bytes=wide_sum("coalesce(bytes_transferred, 0)"),
        )
    )
    return per_device.groupBy("event_month", "disposition").agg(
        *aliased_columns(
            event_count="sum(events)",
            device_count="count(device_id)",
            total_minutes="CAST(sum(minutes) AS DECIMAL(28, 2))",
            total_bytes="CAST(sum(bytes) AS DECIMAL(38, 0))",
        )
    )


def aggregate_monthly_usage(
    events: DataFrame, keys: Sequence[str] = ("device_id",), **extra_aggs: str
) -> DataFrame:
    """Compute the usage metrics and any ``extra_aggs`` per key and ``event_month`` (UTC).

    ``events`` may be a batch or streaming DataFrame.
    """
    return _aggregate_by_month(
        events,
        keys,
        utc_date("event_ts"),
        _usage_agg_exprs() + aliased_columns(**extra_aggs),
    )


def aggregate_billable_usage(events: DataFrame, pricing: DataFrame) -> DataFrame:
    """Aggregate billable events into usage metrics per contract and month.

    A small contracts table is broadcast. With a large one, events are pre-aggregated per device
    and day. Contracts start at midnight, so whole days can be kept or dropped, and even a hot
    device contributes only one row per day to the join.

    In both cases a task holds its aggregation state in memory, with up to nearly one entry per
    event. So unless all contract-months fit in one task, very large inputs are joined to their
    contracts in bounded partitions and aggregated by month there. A hot device is salted across
    those partitions, and its partial aggregates are also merged in bounded partitions.
    """
    contracts = pricing.select(*CONTRACT_COLUMNS)
    date_expr = utc_date("event_ts")
    num_partitions = estimate_partition_count(events)

    def filter_and_aggregate(
        df: DataFrame, keys: Sequence[str] = CONTRACT_COLUMNS
    ) -> DataFrame:
        return aggregate_monthly_usage(
            df.filter(f"{date_expr} >= contract_start_dt"), keys
        )

    if (
        not num_partitions or fits_task(contracts, _TYPICAL_MONTH_COUNT)
    ) and fits_broadcast(contracts):
        return filter_and_aggregate(events.join(F.broadcast(contracts), "device_id"))
    if num_partitions:
        joined = lookup_join(
            events, contracts, ["device_id"], tasks=num_partitions, keep_salt=True
        )
        if SALT_COLUMN not in joined.columns:
            return filter_and_aggregate(joined)
        partial_aggs = filter_and_aggregate(
            joined, [*CONTRACT_COLUMNS, SALT_COLUMN]
        ).repartition(num_partitions, "device_id")
        return merge_usage_aggregates(partial_aggs, [*CONTRACT_COLUMNS, "event_month"])
    daily_usage = events.groupBy(
        "device_id", *aliased_columns(event_date=date_expr)
    ).agg(*_usage_agg_exprs())
    billable = daily_usage.join(contracts, "device_id").filter(
        "event_date >= contract_start_dt"
    )
    return _aggregate_by_month(
        billable, CONTRACT_COLUMNS, "event_date", _usage_merge_exprs()
    )


def merge_usage_aggregates(partial_aggs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial usage aggregates into one row per key."""
    return partial_aggs.groupBy(*keys).agg(*_usage_merge_exprs())


def _aggregate_by_month(
    df: DataFrame, keys: Sequence[str], date_expr: str, agg_exprs: list[Column]
) -> DataFrame:
    # Grouping by a date means that the month is formatted once per group, not once per row.
    grouped = df.groupBy(
        *keys, *aliased_columns(month_start=f"trunc({date_expr}, 'MM')")
    ).agg(*agg_exprs)
    metric_cols = grouped.columns[len(keys) + 1 :]
    return grouped.selectExpr(
        *keys, f"{month_key('month_start')} AS event_month", *metric_cols
    )


def _usage_agg_exprs() -> list[Column]:
    def quantity_expr(event_type: str, quantity: str) -> str:
        return f"IF(event_type = '{event_type}', coalesce({quantity}, 0), 0)"

    # Each call is rounded up to a whole minute for billing.
    billable_minutes = "CAST(ceil(minutes) AS BIGINT)"
    return aliased_columns(
        local_bytes=wide_sum(quantity_expr("data_local", "bytes_transferred")),
        roaming_bytes=wide_sum(quantity_expr("data_roaming", "bytes_transferred")),
        call_mins_roaming=f"sum({quantity_expr('call_mins_roaming', billable_minutes)})",
        call_mins_international=f"sum({quantity_expr('call_mins_international', billable_minutes)})",
        texts_roaming="count_if(event_type = 'texts_roaming')",
        texts_international="count_if(event_type = 'texts_international')",
        event_count="count(*)",
        last_event_ts="max(event_ts)",
    )


def _usage_merge_exprs() -> list[Column]:
    return aliased_columns(
        **{metric: f"CAST(sum({metric}) AS DECIMAL(22, 0))" for metric in BYTE_METRICS},
        **{metric: f"sum({metric})" for metric in UNIT_METRICS},
        event_count="sum(event_count)",
        last_event_ts="max(last_event_ts)",
    )
