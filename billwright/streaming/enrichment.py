"""Append-only log of usage events enriched with customer and plan terms."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from billwright.operators.estimates import enrich_usage
from billwright.operators.joins import (
    estimate_partition_count,
    fits_broadcast,
    repartition_small_input,
)
from billwright.sources.inputs import Inputs, stream_files
from billwright.sources.tables import Warehouse
from billwright.streaming.dimensions import DimensionLoader
from billwright.streaming.runner import StreamConfig, start

ENRICHED_USAGE = "enriched_usage"
ENRICHED_SCHEMA = """
    device_id BIGINT, customer_id BIGINT, event_month STRING, event_type STRING,
    minutes DECIMAL(7, 2), bytes_transferred BIGINT, event_ts TIMESTAMP, ingestion_ts TIMESTAMP,
    plan_name STRING, monthly_fee DECIMAL(18, 2), data_limit_gb STRING,
    overage_per_mb DECIMAL(10, 4), roam_data_per_mb DECIMAL(10, 4),
    roam_call_per_min DECIMAL(10, 4), intl_call_per_min DECIMAL(10, 4), batch_id BIGINT
"""


def start_enrichment(
    inputs: Inputs,
    load_terms: DimensionLoader,
    warehouse: Warehouse,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Append incoming events from known devices to ``enriched_usage`` exactly once.

    Each micro-batch is joined to the current customer snapshot, and skewed device keys are split
    per batch.
    """
    events_df = inputs.stream("usage_events", config.files_per_batch)
    table = warehouse.table(ENRICHED_USAGE)
    table.create(ENRICHED_SCHEMA, ["batch_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        terms_df = load_terms()
        table.append_batch(
            enrich_usage(_repartition_if_needed(batch_df, terms_df), terms_df), batch_id
        )

    return start(events_df.writeStream.foreachBatch(write_batch), table, config)


def read_enriched(warehouse: Warehouse) -> DataFrame:
    """Read the enriched events from all committed micro-batches."""
    return warehouse.read(ENRICHED_USAGE).drop("batch_id")


def stream_enriched(
    warehouse: Warehouse, config: StreamConfig = StreamConfig()
) -> DataFrame:
    """Read the enriched events as a streaming DataFrame."""
    path = warehouse.path(ENRICHED_USAGE)
    return stream_files(warehouse.spark, path, ENRICHED_SCHEMA, config.files_per_batch)


def _repartition_if_needed(batch_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Repartition the micro-batch to use all cores, unless the join will shuffle it anyway."""
    if estimate_partition_count(batch_df) and not fits_broadcast(terms_df):
        return batch_df
    return repartition_small_input(
        batch_df, "device_id", "event_ts", "received_at", task_bytes=2**20
    )
