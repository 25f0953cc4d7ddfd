"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from billwright.errors import ConfigurationError
from billwright.sources import files
from billwright.sources.tables import Table

# Keep state on executor disks instead of the JVM heap, and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, batch size and compaction settings for a streaming query.

    ``every`` sets a processing-time trigger; without it, the query processes the available data
    and stops. Streams that write totals compact away old versions every ``compact_every`` batches.
    """

    every: str | None = None
    files_per_batch: int | None = None
    compact_every: int = 20

    def __post_init__(self) -> None:
        if any(
            n is not None and n < 1 for n in (self.files_per_batch, self.compact_every)
        ):
            raise ConfigurationError(
                "files_per_batch and compact_every must be at least 1"
            )


def start(
    writer: DataStreamWriter, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Start or resume the query that writes to ``table``, using the table path as the query name.

    State is stored in RocksDB unless the session configures another state store provider.
    """
    checkpoint = table.side_folder("checkpoints")
    if not files.exists(table.spark, checkpoint) and not table.read().isEmpty():
        # Batch IDs would restart at 0, so new batches would be mistaken for replays.
        raise ConfigurationError(f"{table.path} has rows, but {checkpoint} is missing")
    for name, value in _STATE_SETTINGS.items():
        table.spark.conf.set(name, table.spark.conf.get(name, value))
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(
        queryName=table.path, checkpointLocation=checkpoint
    )


def run_chained_streams(
    upstream: StreamingQuery,
    start_downstream: Callable[[], StreamingQuery],
    config: StreamConfig,
) -> None:
    """Run an upstream query and a downstream query that reads its output table.

    They run sequentially with an ``availableNow`` trigger, and concurrently otherwise.
    """
    try:
        if not config.every:
            wait_for(upstream)
        wait_for(upstream, start_downstream())
    finally:
        upstream.stop()


def wait_for(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
