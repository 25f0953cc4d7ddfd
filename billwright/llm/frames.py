"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns, order_columns, quoted
from billwright.sources.schemas import create_literal_df
from billwright.sources.scratch import materialize_step, new_scratch_path, write_copy

# Join key that identifies documents even with null or duplicate ids. A struct makes it null-safe.
# Its fields are nullable to match the stored schema, or Spark would cast and reshuffle one side.
DOCUMENT_KEY = "struct(doc_id, IF(text IS NULL, NULL, xxhash64(text)) AS text_hash)"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Low bits of monotonically_increasing_id() that hold the row number; the rest is the partition id.
_ROW_BITS = 33


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its shuffle files.

    Downstream steps read the stored copy, which avoids recomputation and survives executor loss.
    A long job only needs enough local disk for its largest step.
    """
    return _write_with_shuffle_cleanup(rows, new_scratch_path(rows.sparkSession))


def checkpoint_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Run ``step``, :func:`checkpoint` its result and delete its intermediate checkpoints."""
    return materialize_step(spark, step, _write_with_shuffle_cleanup)


def _write_with_shuffle_cleanup(rows: DataFrame, folder: str) -> DataFrame:
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_copy(rows, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def pack_rows(rows: DataFrame, *columns: Column, **expressions: str) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns without name conflicts."""
    return rows.select(
        F.struct("*").alias("row"), *columns, *aliased_columns(**expressions)
    )


def unpack_rows(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing same-named fields."""
    original_columns = [
        quoted(name)
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.selectExpr(
        *(f"row.{name} AS {name}" for name in original_columns), *result_columns
    )


def with_global_rank(rows: DataFrame, *order_by: str) -> DataFrame:
    """Add a consecutive, 0-based ``rank`` column ordered by ``order_by``, with nulls last.

    Range partitions are sorted and numbered in parallel, and only their row counts are collected.
    Tied rows get consecutive ranks, and large groups of ties are spread over several partitions.
    """
    sort_keys = order_columns(order_by)
    numbered_df = checkpoint(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "_origin")
        .sortWithinPartitions(*sort_keys, "_origin")
        .selectExpr("* EXCEPT (_origin)", "monotonically_increasing_id() AS _number")
    ).selectExpr("*", f"shiftright(_number, {_ROW_BITS}) AS _range")
    partition_sizes = dict(sorted(numbered_df.groupBy("_range").count().collect()))
    start_ranks = accumulate(partition_sizes.values(), initial=0)
    offsets = [
        (partition_id, start_rank - (partition_id << _ROW_BITS))
        for partition_id, start_rank in zip(partition_sizes, start_ranks)
    ]
    return numbered_df.join(
        F.broadcast(
            create_literal_df(
                rows.sparkSession, offsets, "_range BIGINT, _shift BIGINT"
            )
        ),
        "_range",
    ).selectExpr(*map(quoted, rows.columns), "_number + _shift AS rank")
