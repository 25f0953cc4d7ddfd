"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from billwright.errors import ConfigurationError
from billwright.sources import files

# Directory of the innermost active scope. Jobs in other threads have their own value.
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """The path of a new folder under the session's ``spark.checkpoint.dir``.

    Only a local session without that setting falls back on a temporary folder.
    """
    return (
        f"{_scope_folder.get() or _get_shared_folder(spark)}/billwright-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data under a new directory and delete it on exit.

    DataFrames materialized inside the block cannot be read after it exits. Scratch data written
    earlier or by concurrent jobs is not affected.
    """
    folder = new_scratch_path(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        files.remove(spark, folder)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage so it can be reused without recomputation.

    The result survives executor loss and gives downstream joins accurate size statistics.
    """
    return write_copy(rows, new_scratch_path(rows.sparkSession), compression)


def write_copy(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``folder`` must not already exist."""
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_step(
    spark: SparkSession,
    step: Callable[[], DataFrame],
    write: Callable[[DataFrame, str], DataFrame] = write_copy,
) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate scratch data."""
    folder = new_scratch_path(spark)
    with scratch_scope(spark):
        return write(step(), folder)


def materialize_bucketed(rows: DataFrame, join_key: str, num_buckets: int) -> DataFrame:
    """Materialize a bucketed DataFrame so a join on ``join_key`` shuffles only the other side.

    The write does not shuffle either. Each task writes one file per bucket it has rows for, so
    each input partition should contain few distinct keys.
    """
    spark = rows.sparkSession
    table_name = f"billwright_{uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    rows.write.bucketBy(num_buckets, join_key).saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark)
    )
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog entry. The DataFrame retains the bucket spec after the drop.
        spark.sql(f"DROP TABLE {table_name}")


def _get_shared_folder(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder all executors can reach"
            )
        shared_dir = _get_local_folder()
    return shared_dir.rstrip("/")


@cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="billwright-")
