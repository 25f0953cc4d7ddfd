"""Storage for billable events and the additive usage aggregates (meters) used to rate invoices.

Both tables are partitioned by ``delivery``. Writing a delivery overwrites only its own partition,
so writes are idempotent. Within a delivery, events are partitioned by month and bucketed by device.
The much smaller meters table is only sorted by month and device.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.functions.dates import utc_month
from billwright.operators import metering
from billwright.operators.joins import (
    repartition_large_input,
    join_with_sized_partitions,
    estimate_partition_count,
    source_bytes,
)
from billwright.sources import buckets
from billwright.sources.tables import Table, Warehouse

BILLABLE_USAGE = "billable_usage"
USAGE_METERS = "usage_meters"
# Target input size per device bucket, used to derive a delivery's bucket count.
BUCKET_BYTES = 2**30

_DEVICE_MONTH_KEY = ["device_id", "event_month"]
_EVENT_PARTITION_COLUMNS = ["event_month", "bucket"]


def store_events(
    warehouse: Warehouse, billable_events: DataFrame, delivery: int = 0
) -> DataFrame:
    """Write and return a delivery's billable events. Delivery 0 overwrites the whole table."""
    num_buckets = buckets.bucket_count(source_bytes(billable_events), BUCKET_BYTES)
    bucketed_events = billable_events.select(
        "*",
        *aliased_columns(
            event_month=utc_month("event_ts"),
            bucket=buckets.bucket_expr("device_id", num_buckets),
        ),
    )
    table = warehouse.table(BILLABLE_USAGE, buckets.lookup_options("device_id"))
    return _write_delivery(
        table,
        bucketed_events,
        delivery,
        _EVENT_PARTITION_COLUMNS,
        _EVENT_PARTITION_COLUMNS,
    )


def store_delivery(
    warehouse: Warehouse, billable_events: DataFrame, delivery: int
) -> DataFrame:
    """Write a delivery's billable events and their meters, and return the meters."""
    # The stored files are sorted by device, so the aggregation shuffles very little data.
    meters = metering.aggregate_monthly_usage(
        store_events(warehouse, billable_events, delivery)
    )
    return _write_delivery(
        warehouse.table(USAGE_METERS), meters, delivery, ["event_month"], []
    )


def total_meters(
    warehouse: Warehouse, changed_keys: DataFrame | None = None
) -> DataFrame:
    """Sum meters across deliveries by device and month, optionally only for ``changed_keys``."""
    meters = warehouse.read(USAGE_METERS)
    if changed_keys is None:
        meters = repartition_large_input(meters, *_DEVICE_MONTH_KEY)
    else:
        changed_month_meters = meters.filter(
            meters["event_month"].isin(get_distinct_months(changed_keys))
        )
        meters = join_with_sized_partitions(
            changed_month_meters, changed_keys, _DEVICE_MONTH_KEY, "left_semi"
        )
    return metering.merge_usage_aggregates(meters, _DEVICE_MONTH_KEY)


def get_distinct_months(rows: DataFrame) -> list[str]:
    """Collect the distinct ``event_month`` values to the driver."""
    return [month for (month,) in rows.select("event_month").distinct().collect()]


def _write_delivery(
    table: Table,
    rows: DataFrame,
    delivery: int,
    cluster_by: list[str],
    partition_by: list[str],
) -> DataFrame:
    sort_columns = [*cluster_by, "device_id"]
    if num_partitions := estimate_partition_count(rows):
        # Each file covers a narrow device range. The row hash acts as a salt for skewed devices.
        clustered_df = rows.repartitionByRange(
            num_partitions, *sort_columns, F.hash(*rows.columns)
        )
    else:
        clustered_df = rows.hint("rebalance", *cluster_by)
    if delivery:
        sorted_df = clustered_df.sortWithinPartitions(*sort_columns)
        table.overwrite_partition("delivery", delivery, sorted_df, partition_by)
    else:
        delivery_df = clustered_df.selectExpr("*", "0 AS delivery")
        sorted_df = delivery_df.sortWithinPartitions("delivery", *sort_columns)
        table.overwrite(sorted_df, ["delivery", *partition_by])
    return table.read().filter(f"delivery = {delivery:d}").drop("delivery", "bucket")
