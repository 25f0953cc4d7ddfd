"""Tables stored as plain Parquet directories and written with Spark's built-in save modes.

``spark.read.parquet(path)`` always returns a table's current rows. Tables support one writer at a
time, and any DataFrame read before a rewrite must be reloaded afterwards.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billwright.errors import ConfigurationError, MissingInputError
from billwright.functions.columns import quoted
from billwright.operators.joins import estimate_partition_count
from billwright.sources import files, staging
from billwright.sources.schemas import (
    as_struct,
    conform_to_schema,
    add_missing_columns,
    create_literal_df,
)
from billwright.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Placeholder partition values by column type, used to store the schema of an empty table.
_PLACEHOLDER_PARTITION_VALUES = {
    "string": "none",
    "date": "1970-01-01",
    "int": "-1",
    "bigint": "-1",
}


class Table:
    """A Parquet table written with the given writer ``options``.

    After :meth:`create`, appends enforce its ``NOT NULL`` constraints.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._options = options or {}
        self._schema: StructType | None = None

    @property
    def relation(self) -> str:
        """The table's SQL identifier. Each statement that uses it reads the latest data."""
        return f"parquet.{quoted(self.path)}"

    def side_folder(self, purpose: str) -> str:
        """Return an auxiliary directory that is outside the table path, so it survives rewrites."""
        parent, _, name = self.path.rpartition("/")
        return f"{parent}/_{purpose}/{name}"

    def exists(self) -> bool:
        """Return whether the table exists and has no pending rewrite."""
        return (
            files.exists(self.spark, f"{self.path}/_SUCCESS")
            and not self._pending_copies()
        )

    def read(self) -> DataFrame:
        """Read the current rows, with the partition columns last."""
        if not self.exists():
            raise MissingInputError(f"there is no complete stored table at {self.path}")
        return self._read(self.path)

    def create(
        self, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the table if it does not exist; otherwise add any missing columns."""
        self.repair()
        if self.exists():
            self.add_columns(schema)
        elif files.exists(self.spark, self.side_folder("checkpoints")):
            raise ConfigurationError(
                f"{self.path} is missing, but its stream has a checkpoint"
            )
        elif partition_by and not files.exists(self.spark, self.path):
            self._schema = as_struct(schema)
            _write_empty_schema_file(
                create_literal_df(self.spark, [], schema), self.path, partition_by
            )
            files.touch(self.spark, f"{self.path}/_SUCCESS")
        else:
            self.overwrite(create_literal_df(self.spark, [], schema), partition_by)
        declared_fields = {field.name: field for field in as_struct(schema)}
        self._schema = StructType(
            [declared_fields.get(field.name, field) for field in self._schema]
        )

    def add_columns(self, schema: StructType | str) -> None:
        """Add any missing columns from ``schema`` as nulls by rewriting the table."""
        existing_df = self._stored()
        if not set(as_struct(schema).names) <= set(existing_df.columns):
            self.replace(
                add_missing_columns(existing_df, schema),
                self._partition_columns(self.path),
            )

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Overwrite the data and schema in a single write and return the row count.

        Existing data is lost even if the write fails. Use this for derived tables that are too
        large to write twice.
        """
        require_only_spark_output(self.spark, self.path)
        for stale_copy in self._pending_copies():
            stale_copy.settle()
        self._schema = df.schema.toNullable()
        return self._overwrite(self.path, df, partition_by)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[int], None] | None = None,
    ) -> int:
        """Like :meth:`overwrite`, but stage the data before modifying the table.

        ``df`` can therefore be derived from the table, and a failure while computing it leaves the
        table unchanged. ``check`` receives the row count and can raise to reject the write. If the
        job crashes while publishing, the next writer finishes; otherwise staged data is deleted.
        """
        if not check and not self.exists():
            return self.overwrite(df, partition_by)
        require_only_spark_output(self.spark, self.path)
        with staging.new_copy(self.spark, self.side_folder("staged")) as staged_copy:
            row_count = self._overwrite(staged_copy.folder, df, partition_by)
            if check:
                check(row_count)
            self._schema = df.schema.toNullable()
            self._approve_and_publish(staged_copy, staging.WHOLE_TABLE)
        return row_count

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Rewrite the table with ``transform`` applied, preserving its schema and partitioning."""
        existing_df = self._stored()
        updated_df = conform_to_schema(transform(existing_df), existing_df.schema)
        return self.replace(updated_df, self._partition_columns(self.path))

    def append(self, df: DataFrame) -> int:
        """Conform ``df`` to the table schema, append it and return the number of rows written."""
        self.repair()
        self._schema = self._schema or self.read().schema
        partition_cols = self._partition_columns(self.path)
        return self._write(
            conform_to_schema(df, self._schema), self.path, partition_cols, "append"
        )

    def insert_new(
        self, df: DataFrame, keys: Sequence[str], among: str = "true"
    ) -> int:
        """Idempotently append the rows whose key is not already in the table.

        Keys must be unique in ``df``. ``among`` is a SQL predicate that limits the lookup to
        existing rows that could have a matching key.
        """
        existing_keys_df = self._stored().filter(among).select(*keys)
        return self.append(df.join(existing_keys_df, list(keys), "left_anti"))

    def append_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Append a micro-batch to a table partitioned by ``batch_id``, unless it already exists.

        The files are committed atomically. Returns whether the batch was computed and written.
        """
        partition_path = f"{self.path}/batch_id={batch_id}"
        if files.exists(self.spark, partition_path):
            return False
        # Avoid a partitioned write: each task would buffer and sort all its rows by a constant.
        with staging.new_copy(self.spark, self.side_folder("staged")) as staged_copy:
            if self._write(
                df.drop("batch_id"), staged_copy.folder, (), "errorifexists"
            ):
                files.rename(self.spark, staged_copy.folder, partition_path)
        return True

    def batch_before(self, batch_id: int) -> DataFrame | None:
        """Return the latest non-empty micro-batch before ``batch_id``, if any."""
        batch_paths = (
            f"{self.path}/batch_id={previous_id}"
            for previous_id in reversed(range(batch_id))
        )
        latest_path = next(
            (path for path in batch_paths if files.exists(self.spark, path)), None
        )
        return latest_path and self._read(latest_path)

    def overwrite_partition(
        self, column: str, value: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        """Overwrite one top-level partition. ``df`` must not contain ``column``."""
        return self._write(
            df, f"{self.path}/{column}={value:d}", partition_by, "overwrite"
        )

    def merge_partitions(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        staged: bool = True,
    ) -> int:
        """Rewrite only the affected partitions with ``merge_fn(existing_df, changes_df)``.

        Data is staged as in :meth:`replace`, so a crash loses no rows. Only the values of the
        table's single partition column are collected to the driver. Returns the merged row count.

        With ``staged=False``, data is written only once, but a crash may lose a partition. Use it
        only if the table can be recomputed and every affected partition keeps at least one row.
        """
        existing_df = self._stored()
        partition_cols = self._partition_columns(self.path)
        if len(partition_cols) != 1:
            raise ConfigurationError(f"{self.path} is not partitioned by one column")
        partition_key = F.concat_ws("", *partition_cols)
        changes_df.persist()
        try:
            affected_partitions = [
                value
                for (value,) in changes_df.select(partition_key).distinct().collect()
            ]
            if not affected_partitions:
                return 0
            merged_df = conform_to_schema(
                merge_fn(
                    existing_df.filter(partition_key.isin(affected_partitions)),
                    changes_df,
                ),
                existing_df.schema,
            )
            if not staged:
                return self._write(
                    merged_df,
                    self.path,
                    partition_cols,
                    "overwrite",
                    staging.OWN_PARTITIONS,
                )
            with staging.new_copy(
                self.spark, self.side_folder("staged")
            ) as staged_copy:
                row_count = self._write(
                    merged_df, staged_copy.folder, partition_cols, "overwrite"
                )
                if files.count(self.spark, staged_copy.folder, "*=*") >= len(
                    affected_partitions
                ):
                    self._approve_and_publish(staged_copy, staging.OWN_PARTITIONS)
                else:
                    # Dynamic overwrite cannot empty a partition, so rewrite the whole table.
                    unaffected_df = existing_df.filter(
                        ~partition_key.isin(affected_partitions)
                    )
                    self.replace(
                        unaffected_df.unionByName(self._read(staged_copy.folder)),
                        partition_cols,
                    )
            return row_count
        finally:
            changes_df.unpersist()

    def compact(self) -> int:
        """Compact the small files left by repeated appends."""
        return self.update(
            lambda df: df.hint("rebalance", *self._partition_columns(self.path))
        )

    def repair(self) -> None:
        """Complete any interrupted rewrite. Every writer calls this first."""
        for staged_copy in self._pending_copies():
            log.warning(
                "Finishing the rewrite of %s; %s is then unused",
                self.path,
                staged_copy.folder,
            )
            self._schema = None
            self._publish(staged_copy, staged_copy.pending_scope())

    def _stored(self) -> DataFrame:
        self.repair()
        existing_df = self.read()
        self._schema = self._schema or existing_df.schema
        return existing_df

    def _pending_copies(self) -> list[staging.StagedCopy]:
        return staging.list_pending_copies(self.spark, self.side_folder("staged"))

    def _approve_and_publish(
        self, staged_copy: staging.StagedCopy, overwrite_mode: str
    ) -> None:
        for stale_copy in self._pending_copies():
            stale_copy.settle()
        staged_copy.approve(overwrite_mode)
        self._publish(staged_copy, overwrite_mode)

    def _publish(self, staged_copy: staging.StagedCopy, overwrite_mode: str) -> None:
        partition_cols = self._partition_columns(staged_copy.folder)
        self._overwrite(
            self.path,
            _read_for_rewrite(self._read(staged_copy.folder), partition_cols),
            partition_cols,
            overwrite_mode,
        )
        staged_copy.settle()

    def _read(self, path: str) -> DataFrame:
        if self._schema:
            return self.spark.read.schema(self._schema.toNullable()).parquet(path)
        df = self.spark.read.parquet(path)
        # An all-null partition column is inferred as void, so cast it to string.
        return df.withColumns(
            {n: F.col(n).cast("string") for n, t in df.dtypes if t == "void"}
        )

    def _overwrite(
        self,
        path: str,
        df: DataFrame,
        partition_by: Sequence[str],
        overwrite_mode: str = staging.WHOLE_TABLE,
    ) -> int:
        row_count = self._write(df, path, partition_by, "overwrite", overwrite_mode)
        if partition_by and not row_count:
            _write_empty_schema_file(df, path, partition_by)
        return row_count

    def _write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str],
        mode: str,
        overwrite_mode: str = staging.WHOLE_TABLE,
    ) -> int:
        observation = Observation()
        (
            df.observe(observation, F.expr("count(*) AS rows"))
            .write.options(partitionOverwriteMode=overwrite_mode, **self._options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(path, mode, list(partition_by) or None)
        )
        return observation.get["rows"]

    def _partition_columns(self, path: str) -> list[str]:
        partition_dir = next(files.list_names(self.spark, path, "*=*"), None)
        if partition_dir is None:
            return []
        return [
            partition_dir.partition("=")[0],
            *self._partition_columns(f"{path}/{partition_dir}"),
        ]


@dataclass(frozen=True)
class Warehouse:
    """A directory of Parquet tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table or export."""
        return f"{self.folder.rstrip('/')}/{name}"

    def table(self, name: str, options: Mapping[str, str] | None = None) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name), options)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of the named table."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table with ``df`` and read it back from storage."""
        table = self.table(name)
        table.replace(df)
        return table.read()


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's shared scratch storage."""
    return Warehouse(spark, new_scratch_path(spark))


def require_only_spark_output(spark: SparkSession, path: str) -> None:
    """Raise if a directory about to be overwritten contains files not written by Spark."""
    if files.count(spark, path) > files.count(spark, path, "{part-*,_*,.*,*=*}"):
        raise ConfigurationError(
            f"{path} holds other files, so it will not be overwritten"
        )


def _read_for_rewrite(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition a Parquet scan so each write task fits in memory, preserving file and row order.

    In a partitioned write each task sorts all of its rows, and a Parquet split expands to many
    times its on-disk size in memory.
    """
    if not partition_by or not (num_partitions := estimate_partition_count(df)):
        return df
    position_cols = {
        "_file": F.col("_metadata.file_name"),
        "_row": F.col("_metadata.row_index"),
    }
    sort_cols = [*partition_by, *position_cols]
    repartitioned_df = df.withColumns(position_cols).repartitionByRange(
        num_partitions, *sort_cols
    )
    return repartitioned_df.sortWithinPartitions(*sort_cols).drop(*position_cols)


def _write_empty_schema_file(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Write a zero-row Parquet file so the schema of an empty partitioned table can be inferred."""
    dtypes = dict(df.dtypes)
    partition_dir = "/".join(
        f"{name}={_PLACEHOLDER_PARTITION_VALUES[dtypes[name]]}" for name in partition_by
    )
    df.drop(*partition_by).limit(0).write.parquet(f"{path}/{partition_dir}")
