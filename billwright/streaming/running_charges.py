"""Streaming month-to-date usage and estimated charges for each customer.

Events are partially aggregated in each task before the shuffle, so even a device with a third of
all usage causes no skew. Each micro-batch appends only the totals that changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billwright.errors import ConfigurationError
from billwright.operators import estimates, metering
from billwright.sources.change_log import ChangeLog
from billwright.sources.inputs import Inputs
from billwright.sources.tables import Warehouse
from billwright.streaming.dimensions import DimensionLoader, make_terms_loader
from billwright.streaming.enrichment import start_enrichment, stream_enriched
from billwright.streaming.runner import StreamConfig, run_chained_streams, start
from billwright.streaming.totals import (
    ACCOUNT_COLUMNS,
    MOST_EVENTS_FIRST,
    TOTAL_KEY,
    BatchSink,
    make_change_log_sink,
)

RUNNING_CHARGES = "running_charges"


def run_running_charges(
    inputs: Inputs,
    warehouse: Warehouse,
    pace: StreamConfig = StreamConfig(),
    *,
    terms: DimensionLoader | None = None,
    sink: BatchSink | None = None,
) -> None:
    """Stream usage events into ``enriched_usage`` and aggregate them into ``running_charges``.

    ``terms`` defaults to a loader over the subscriber and plan inputs.
    """
    if not inputs.folder or not warehouse.folder:
        raise ConfigurationError(
            "an input folder and a warehouse folder are both needed"
        )
    inputs.require("usage_events")
    run_chained_streams(
        start_enrichment(inputs, terms or make_terms_loader(inputs), warehouse, pace),
        lambda: start_running_totals(warehouse, pace, sink),
        pace,
    )


def start_running_totals(
    warehouse: Warehouse,
    pace: StreamConfig = StreamConfig(),
    sink: BatchSink | None = None,
) -> StreamingQuery:
    """Aggregate ``enriched_usage``, including all late events. State is retained for every month.

    Each micro-batch passes its updated readings to ``sink``, by default :func:`make_upsert_sink`.
    """
    sink = sink or make_upsert_sink(warehouse, pace)
    readings_df = metering.aggregate_monthly_usage(
        stream_enriched(warehouse, pace), ACCOUNT_COLUMNS
    )
    change_log = get_totals_change_log(warehouse)
    change_log.create(_price_readings(readings_df, 0).schema)
    return start(
        readings_df.writeStream.outputMode("update").foreachBatch(sink),
        change_log.table,
        pace,
    )


def make_upsert_sink(
    warehouse: Warehouse,
    pace: StreamConfig = StreamConfig(),
    delivery: int | None = None,
) -> BatchSink:
    """Return a sink that prices updated readings and upserts them into ``running_charges``.

    The sink is idempotent: replaying any earlier batch has no effect. ``last_delivery`` is set to
    ``delivery`` if given, otherwise to the batch ID.
    """
    change_log_sink = make_change_log_sink(
        get_totals_change_log(warehouse), pace.compact_every
    )

    def write_batch(readings_df: DataFrame, batch_id: int) -> None:
        change_log_sink(
            _price_readings(readings_df, batch_id if delivery is None else delivery),
            batch_id,
        )

    return write_batch


def get_totals_change_log(warehouse: Warehouse) -> ChangeLog:
    """Return the ``running_charges`` change log. Call ``read()`` on it for the current totals."""
    return ChangeLog(
        warehouse.table(RUNNING_CHARGES), TOTAL_KEY, MOST_EVENTS_FIRST, "event_month"
    )


def _price_readings(readings_df: DataFrame, delivery: int) -> DataFrame:
    return estimates.with_estimated_charges(readings_df).withColumn(
        "last_delivery", F.lit(delivery)
    )
