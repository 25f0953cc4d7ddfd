"""Per-batch throughput and state store metrics for streaming queries."""

import logging
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from threading import Condition
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql.streaming import listener

from billwright.sources.schemas import create_literal_df
from billwright.sources.tables import Warehouse

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = """
    batch_id BIGINT, started_at TIMESTAMP, seconds DOUBLE, input_rows BIGINT,
    rows_per_second DOUBLE, state_rows BIGINT, state_bytes BIGINT, changed_rows BIGINT,
    evicted_rows BIGINT, dropped_rows BIGINT
"""
# Spark's state operator metrics for the last five columns of PROGRESS_SCHEMA.
_STATE_METRICS = (
    "numRowsTotal",
    "memoryUsedBytes",
    "numRowsUpdated",
    "numRowsRemoved",
    "numRowsDroppedByWatermark",
)
_LAST_EVENTS_TIMEOUT_SECONDS = 30


@contextmanager
def recorded_progress(
    warehouse: Warehouse, save_every: timedelta = timedelta(minutes=5)
) -> Iterator[None]:
    """Record progress metrics for the warehouse's streams that run inside the block.

    Metrics for each stream are written to ``<table>_progress``, one row per micro-batch.
    """
    recorder = _ProgressRecorder(warehouse, save_every.total_seconds())
    warehouse.spark.streams.addListener(recorder)
    try:
        yield
    finally:
        recorder.await_last_events()
        warehouse.spark.streams.removeListener(recorder)
        recorder.save()


def read_progress(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read the per-batch metrics of the stream that writes to ``table_name``."""
    return warehouse.read(f"{table_name}_progress")


class _ProgressRecorder(listener.StreamingQueryListener):
    def __init__(self, warehouse: Warehouse, save_seconds: float) -> None:
        self._warehouse = warehouse
        self._save_seconds = save_seconds
        self._saved = monotonic()
        self._running = {}
        self._unsaved = defaultdict(list)
        self._changed = Condition()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        warehouse_prefix = self._warehouse.path("")
        if (event.name or "").startswith(warehouse_prefix):
            self._running[event.runId] = event.name.removeprefix(warehouse_prefix)

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        table_name = self._running.get(progress.runId)
        if table_name is None or "addBatch" not in progress.durationMs:
            return
        state_metrics = [
            sum(getattr(op, name) for op in progress.stateOperators)
            for name in _STATE_METRICS
        ]
        timing = (
            datetime.fromisoformat(progress.timestamp),
            progress.batchDuration / 1000,
        )
        rate = progress.processedRowsPerSecond
        log.info(
            "%s, batch %d: %.0f rows/s, %d state rows",
            table_name,
            progress.batchId,
            rate,
            state_metrics[0],
        )
        with self._changed:
            self._unsaved[table_name].append(
                (progress.batchId, *timing, progress.numInputRows, rate, *state_metrics)
            )
        if monotonic() - self._saved >= self._save_seconds:
            self.save()

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.pop(event.runId, None)
            self._changed.notify_all()

    def await_last_events(self) -> None:
        """Wait for the final listener events, which Spark delivers asynchronously."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._running, _LAST_EVENTS_TIMEOUT_SECONDS
            )

    def save(self) -> None:
        """Flush the buffered metrics to their progress tables."""
        with self._changed:
            for name in list(self._unsaved):
                table = self._warehouse.table(f"{name}_progress")
                table.create(PROGRESS_SCHEMA)
                progress_df = create_literal_df(
                    table.spark, self._unsaved[name], PROGRESS_SCHEMA
                )
                table.append(progress_df.coalesce(1))
                del self._unsaved[name]
            self._saved = monotonic()
