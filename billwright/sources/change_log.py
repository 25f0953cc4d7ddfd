"""An append-only Parquet change log for frequently updated keyed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from billwright.functions.columns import aliased_columns, order_clause
from billwright.operators.joins import (
    repartition_large_input,
    estimate_partition_count,
    get_shuffle_partitions,
)
from billwright.operators.relational import get_top_k_per_key
from billwright.sources.tables import Table

# Within a partition, each range of this many values of the first key column goes to one task.
# The task sorts its rows, and several ranges may hash to the same task.
_IDS_PER_FILE = 100_000
# Compact any partition that exceeds the file count expected for its rows by more than this.
_MAX_EXTRA_FILES = 50


def latest_rows_sql(
    relation: str, key: Sequence[str], newest_first: Sequence[str]
) -> str:
    """Build a SQL query that selects the latest row for each key in a relation."""
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} {order_clause(newest_first)})"
    return f"SELECT * EXCEPT (_age) FROM (SELECT *, {row_number_expr} AS _age FROM {relation}) WHERE _age = 1"


@dataclass(frozen=True)
class ChangeLog:
    """A log of row versions in ``table``. The first per key in ``newest_first`` order is current.

    A batch never deletes stored rows, and its cost scales with its changes rather than the table
    size. ``key`` must start with an integer id and include the ``partition`` column.
    """

    table: Table
    key: Sequence[str]
    newest_first: Sequence[str]
    partition: str

    def create(self, schema: StructType) -> None:
        """Create the table for rows of this schema if it does not exist."""
        self.table.create(
            schema.toNullable().add("batch_id", LongType()), [self.partition]
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are still pushed down."""
        return self._latest(self.table.read())

    def append(
        self, changes: DataFrame, batch_id: int, *, may_be_replay: bool = True
    ) -> int:
        """Append a batch of new row versions and return the number of rows written.

        A replay skips rows already written by an earlier attempt.
        """
        batch_df = changes.withColumn("batch_id", F.lit(batch_id))
        if may_be_replay:
            written_df = (
                self.table.read().filter(f"batch_id = {batch_id:d}").alias("written")
            )
            join_condition = " AND ".join(
                f"written.{name} <=> changed.{name}" for name in self.key
            )
            batch_df = batch_df.alias("changed").join(
                written_df, F.expr(join_condition), "left_anti"
            )
        return self.table.append(self._in_few_files(batch_df, changes))

    def compact(self, since_batch: int = 0) -> int:
        """Drop superseded versions from partitions changed in or after ``since_batch``.

        A partition is rewritten only once half its rows are superseded or it has many small files,
        so compaction writes about as much as the batches did. Returns the number of rows written.
        """
        stored_df = self.table.read()
        changed_partitions = (
            stored_df.filter(f"batch_id >= {since_batch:d}")
            .select(self.partition)
            .distinct()
        )
        partition_values = [value for (value,) in changed_partitions.collect()]
        partition_col = F.col(self.partition)
        count_exprs = aliased_columns(
            versions="count(*)",
            current=f"count(DISTINCT xxhash64({', '.join(self.key)}))",
            files="approx_count_distinct(_metadata.file_name)",
        )
        partitions_to_compact = (
            stored_df.filter(
                partition_col.isin(partition_values)
                | (partition_col.isNull() & F.lit(None in partition_values))
            )
            .groupBy(self.partition)
            .agg(*count_exprs)
            .filter(
                f"versions >= 2 * current OR files - current / {_IDS_PER_FILE} > {_MAX_EXTRA_FILES}"
            )
        )
        return self.table.merge_partitions(
            partitions_to_compact,
            lambda versions, _: self._in_few_files(self._latest(versions), versions),
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        # Repartition first, or each task would sort its entire input split before the shuffle.
        repartitioned_df = repartition_large_input(
            versions, self.key[0], self.partition
        )
        return get_top_k_per_key(
            repartitioned_df, self.key, self.newest_first, 1, "_age"
        ).drop("_age")

    def _in_few_files(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Repartition and sort so that tasks do not each write a small file to every partition.

        The task count scales with the size of ``source_df``, from which ``df`` was derived.
        """
        num_partitions = max(
            get_shuffle_partitions(df), estimate_partition_count(source_df) or 0
        )
        id_range = F.expr(f"{self.key[0]} DIV {_IDS_PER_FILE}")
        repartitioned_df = df.repartition(num_partitions, self.partition, id_range)
        return repartitioned_df.sortWithinPartitions(self.partition, self.key[0])
