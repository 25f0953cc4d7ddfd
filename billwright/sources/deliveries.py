"""Incremental ingestion in numbered batches (deliveries), each of which reads only new data."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.functions.dates import timestamp_literal
from billwright.sources.inputs import Inputs
from billwright.sources.schemas import conform_to_schema
from billwright.sources.tables import Table

log = logging.getLogger(__name__)

# One row per delivery and file read. ``taken_before`` is null once the file is fully ingested.
# A file is marked ``withdrawn`` when found modified or missing; its row is kept for history.
# A delivery is marked ``reopened`` while it is being reprocessed.
# While the first delivery is being rebuilt, the ledger holds a single all-null row.
LEDGER_SCHEMA = """
    file STRUCT<file_path: STRING, file_size: BIGINT, file_modification_time: TIMESTAMP>,
    delivery INT, row_count BIGINT, taken_before TIMESTAMP, withdrawn BOOLEAN, reopened BOOLEAN
"""
FIRST_DELIVERY = 0
FILE_METADATA_EXPR = "struct(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"


@dataclass(frozen=True)
class Delivery:
    """A batch of ``offered`` rows, tagged by source ``file``, up to the ``received_before`` cutoff."""

    number: int
    offered: DataFrame
    received_before: datetime | None

    @property
    def rows(self) -> DataFrame:
        """The rows ingested by this delivery."""
        return self.offered.filter(self._is_taken).drop("file")

    @property
    def ledger_rows(self) -> DataFrame:
        """The ledger entries recording how much of each file this delivery ingests."""
        cutoff = (
            timestamp_literal(self.received_before) if self.received_before else "NULL"
        )
        agg_exprs = aliased_columns(
            delivery=str(self.number),
            row_count=f"count_if({self._is_taken})",
            taken_before=f"IF(count_if({self._is_taken}) < count(*), {cutoff}, NULL)",
            withdrawn="false",
            reopened="false",
        )
        return conform_to_schema(
            self.offered.groupBy("file").agg(*agg_exprs), LEDGER_SCHEMA
        )

    @property
    def _is_taken(self) -> str:
        return (
            f"received_at < {timestamp_literal(self.received_before)}"
            if self.received_before
            else "true"
        )


@dataclass(frozen=True)
class FileLedger:
    """A ledger, stored in ``table``, of the files a job has ingested from the input ``source``.

    Any unlisted file is new, regardless of its modification time or row timestamps. A delivery is
    recorded only on completion, so an interrupted one is retried under the same number.
    """

    table: Table
    inputs: Inputs
    source: str

    def restart(self, received_before: datetime | None = None) -> Delivery:
        """Reset the ledger and return the first delivery, which covers every file."""
        self.table.repair()
        if self.table.exists():
            self.table.overwrite(
                conform_to_schema(self.table.spark.range(1), LEDGER_SCHEMA)
            )
        source_df = self.inputs.read(self.source).selectExpr("*", FILE_METADATA_EXPR)
        return Delivery(FIRST_DELIVERY, source_df, received_before)

    def unsettled(self) -> set[int]:
        """Return the deliveries to reprocess: those still open or with a modified or missing file.

        If there have been no deliveries yet, return only the first delivery's number.
        """
        self.table.repair()
        if not self.table.exists():
            return {FIRST_DELIVERY}
        delivery_numbers = _collect_delivery_numbers(
            self._compared().filter("reopened OR (gone AND NOT withdrawn)")
        )
        if delivery_numbers:
            log.warning(
                "The deliveries %s do not match the files of %s",
                delivery_numbers,
                self.source,
            )
        return delivery_numbers

    def deliveries_of(self, files: DataFrame) -> set[int]:
        """Return the numbers of the deliveries that read any ``file`` in ``files``."""
        return _collect_delivery_numbers(
            self._entries().filter("NOT withdrawn").join(files, "file", "left_semi")
        )

    def reopen(self, delivery_numbers: Collection[int]) -> list[Delivery]:
        """Mark these deliveries' modified or missing files withdrawn and return each without them.

        The deliveries stay unsettled until :meth:`settle` is called. Modified files, and missing
        files that reappear, are treated as new from now on.
        """
        if not delivery_numbers:
            return []
        is_selected = F.col("delivery").isin(list(delivery_numbers))
        is_withdrawn = F.col("withdrawn") | (is_selected & F.col("gone"))
        flag_updates = {
            "withdrawn": is_withdrawn,
            "reopened": F.col("reopened") | is_selected,
        }
        self.table.replace(self._compared().withColumns(flag_updates).drop("gone"))
        return [self._taken_by(number) for number in sorted(delivery_numbers)]

    def settle(self) -> None:
        """Mark all reopened deliveries as complete."""
        self.table.replace(self._entries().withColumn("reopened", F.lit(False)))

    def outstanding(self, received_before: datetime | None = None) -> Delivery | None:
        """Return the next delivery if any file is not fully ingested. Collects paths, not data."""
        ledger = self._entries()
        active_entries = ledger.filter("NOT withdrawn")
        file_progress = active_entries.groupBy("file").agg(
            *aliased_columns(
                whole="any(taken_before IS NULL)",
                since="unix_micros(max(taken_before))",
            )
        )
        pending_groups = (
            self._listing()
            .join(file_progress, "file", "left")
            .filter("whole IS NOT TRUE")
            .groupBy("since")
            .agg(*aliased_columns(paths="collect_list(file.file_path)"))
            .collect()
        )
        if not pending_groups:
            return None
        dfs = (self._received_since(paths, since) for since, paths in pending_groups)
        (next_number,) = ledger.selectExpr("coalesce(max(delivery), 0) + 1").first()
        return Delivery(next_number, reduce(DataFrame.union, dfs), received_before)

    def record(self, delivery: Delivery) -> None:
        """Record a completed delivery. Its entries are written as one file, so the commit is atomic."""
        write = self.table.append if delivery.number else self.table.overwrite
        write(delivery.ledger_rows.coalesce(1))

    def _taken_by(self, delivery_number: int) -> Delivery:
        """Rebuild a delivery without its withdrawn files, keeping its original range of each file."""
        window_prefix = (
            "PARTITION BY file ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING"
        )
        time_bounds = aliased_columns(
            since=f"unix_micros(max(taken_before) OVER ({window_prefix} AND 1 PRECEDING))",
            until="unix_micros(taken_before)",
        )
        file_groups = (
            self._entries()
            .filter("NOT withdrawn")
            .select("delivery", "file", *time_bounds)
            .filter(f"delivery = {delivery_number:d}")
            .groupBy("since", "until")
            .agg(*aliased_columns(paths="collect_list(file.file_path)"))
            .collect()
        )
        dfs = [
            self._received_since(paths, since).filter(
                "true" if until is None else f"unix_micros(received_at) < {until}"
            )
            for since, until, paths in file_groups
        ]
        if not dfs:
            dfs = [
                self.inputs.read(self.source)
                .selectExpr("*", FILE_METADATA_EXPR)
                .limit(0)
            ]
        return Delivery(delivery_number, reduce(DataFrame.union, dfs), None)

    def _received_since(self, paths: list[str], since_micros: int | None) -> DataFrame:
        df = self.inputs.read_files(self.source, paths).selectExpr(
            "*", FILE_METADATA_EXPR
        )
        if since_micros is None:
            return df
        return df.filter(f"(unix_micros(received_at) < {since_micros}) IS NOT TRUE")

    def _entries(self) -> DataFrame:
        return conform_to_schema(self.table.read(), LEDGER_SCHEMA).fillna(False)

    def _compared(self) -> DataFrame:
        """Return the ledger entries, flagging files modified or deleted since ingestion as ``gone``."""
        current_files = self._listing().selectExpr("file", "false AS gone")
        return (
            self._entries().join(current_files, "file", "left").fillna({"gone": True})
        )

    def _listing(self) -> DataFrame:
        folder = self.inputs.path(self.source)
        return self.inputs.spark.read.load(folder, "binaryFile").selectExpr(
            FILE_METADATA_EXPR
        )


def _collect_delivery_numbers(entries: DataFrame) -> set[int]:
    delivery_numbers = entries.selectExpr(
        f"coalesce(delivery, {FIRST_DELIVERY})"
    ).distinct()
    return {number for (number,) in delivery_numbers.collect()}
