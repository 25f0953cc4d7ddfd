"""Running charges that are finalized shortly after month end, keeping streaming state bounded.

The pipeline has two streams. The first aggregates each micro-batch's on-time events by device,
joins them to the current customer snapshot and appends them to ``closing_readings``. The second
runs a stateful aggregation over those readings and appends changed totals to ``closing_charges``.

State is evicted by an arrival-time watermark. With an event-time watermark, one bad clock could
close the month for every customer. A reading's ``held_until`` is its month-close time. If it was
received on time but its file lands after the close, the latest arrival time seen so far is used
instead. Both are ahead of the watermark, so no reading is ever dropped as late data.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billwright.functions.columns import aliased_columns
from billwright.operators import estimates, metering
from billwright.sources.change_log import ChangeLog
from billwright.sources.inputs import Inputs, stream_files
from billwright.sources.tables import Table, Warehouse
from billwright.streaming.dimensions import DimensionLoader, make_terms_loader
from billwright.streaming.runner import StreamConfig, run_chained_streams, start
from billwright.streaming.totals import (
    ACCOUNT_COLUMNS,
    MOST_EVENTS_FIRST,
    TOTAL_KEY,
    make_change_log_sink,
)

CLOSING_READINGS = "closing_readings"
CLOSING_CHARGES = "closing_charges"

_STATE_KEY = (*TOTAL_KEY, "held_until")


def run_month_close(
    inputs: Inputs,
    warehouse: Warehouse,
    pace: StreamConfig = StreamConfig(),
    *,
    terms: DimensionLoader | None = None,
    delay: timedelta = estimates.MONTH_CLOSE_DELAY,
) -> None:
    """Update ``closing_charges`` with usage that arrives up to ``delay`` after month end."""
    events_df = inputs.stream("usage_events", pace.files_per_batch)
    run_chained_streams(
        start_closing_readings(
            events_df, terms or make_terms_loader(inputs), warehouse, pace, delay
        ),
        lambda: start_closing_totals(warehouse, pace),
        pace,
    )


def read_closing_charges(warehouse: Warehouse) -> DataFrame:
    """Return the current usage totals and estimated charges for closed and open months."""
    readings_df = metering.merge_usage_aggregates(
        get_totals_change_log(warehouse).read(), TOTAL_KEY
    )
    return estimates.with_estimated_charges(readings_df)


def start_closing_readings(
    events_df: DataFrame,
    terms: DimensionLoader,
    warehouse: Warehouse,
    pace: StreamConfig = StreamConfig(),
    delay: timedelta = estimates.MONTH_CLOSE_DELAY,
) -> StreamingQuery:
    """Append per-batch usage aggregates for known devices to ``closing_readings`` exactly once."""

    def aggregate_batch(batch_df: DataFrame, latest_arrival_expr: str) -> DataFrame:
        # Cap the arrival time at now() to guard against future-dated rows.
        readings_df = metering.aggregate_monthly_usage(
            batch_df, arrived="least(max(received_at), now())"
        )
        return readings_df.join(terms().select(*ACCOUNT_COLUMNS), "device_id").select(
            *TOTAL_KEY,
            *metering.USAGE_METRICS,
            *aliased_columns(
                hold=f"greatest({estimates.month_close_expr('last_event_ts', delay)}, {latest_arrival_expr})",
                arrived_by=f"greatest(arrived, {latest_arrival_expr})",
            ),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_batch(
            aggregate_batch(batch_df, _latest_arrival_sql(table, batch_id)), batch_id
        )

    table = warehouse.table(CLOSING_READINGS)
    schema_df = aggregate_batch(events_df, "NULL").selectExpr("*", "0L AS batch_id")
    table.create(schema_df.schema.toNullable(), ["batch_id"])
    on_time_df = estimates.drop_late_events(events_df, delay)
    return start(on_time_df.writeStream.foreachBatch(write_batch), table, pace)


def start_closing_totals(
    warehouse: Warehouse, pace: StreamConfig = StreamConfig()
) -> StreamingQuery:
    """Aggregate ``closing_readings``, keeping state only for open months."""
    # Do not limit files per trigger, or readings could be processed out of order.
    schema = warehouse.read(CLOSING_READINGS).schema
    readings_df = stream_files(
        warehouse.spark, warehouse.path(CLOSING_READINGS), schema
    )
    watermarked_df = readings_df.withWatermark("arrived_by", "1 second")
    # Spark evicts a group once the watermark passes the key column carrying the watermark metadata.
    held_until = F.col("hold").alias(
        "held_until", metadata=watermarked_df.schema["arrived_by"].metadata
    )
    keyed_df = watermarked_df.select(*TOTAL_KEY, held_until, *metering.USAGE_METRICS)
    totals_df = metering.merge_usage_aggregates(keyed_df, _STATE_KEY)
    change_log = get_totals_change_log(warehouse)
    sink = make_change_log_sink(change_log, pace.compact_every)
    change_log.create(totals_df.schema)
    return start(
        totals_df.writeStream.outputMode("update").foreachBatch(sink),
        change_log.table,
        pace,
    )


def get_totals_change_log(warehouse: Warehouse) -> ChangeLog:
    """Return the ``closing_charges`` change log. Files landing after close get separate rows."""
    return ChangeLog(
        warehouse.table(CLOSING_CHARGES), _STATE_KEY, MOST_EVENTS_FIRST, "event_month"
    )


def _latest_arrival_sql(readings_table: Table, batch_id: int) -> str:
    """Return a SQL expression for the latest arrival time in all batches before ``batch_id``."""
    previous_df = readings_table.batch_before(batch_id)
    if previous_df is None:
        return "NULL"
    return f"timestamp_micros({previous_df.selectExpr('unix_micros(max(arrived_by))').first()[0]})"
