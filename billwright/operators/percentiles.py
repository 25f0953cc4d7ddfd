"""Exact percentiles for groups of any size, computed as plain aggregates over ranked rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns, order_columns
from billwright.operators.joins import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    source_bytes,
)
from billwright.sources.scratch import materialize


def with_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each row's 1-based ``value_position`` in its group and the group's ``value_count``.

    Nulls sort last and are not counted. Unless the input is small, it is range-partitioned by key
    and value, and each partition is ranked independently. If a group spans several partitions, as
    a hot key does, its positions are offset by its counts in the preceding partitions. Tied values
    can also be split across partitions.
    """

    def add_positions(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            f"PARTITION BY {', '.join(partition_cols)} ORDER BY {value_col} NULLS LAST"
        )
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        positions = aliased_columns(
            value_position=f"BIGINT(row_number() OVER ({window}))",
            value_count=f"count({value_col}) OVER ({window} {unbounded_frame})",
        )
        return input_df.select("*", *positions)

    if source_bytes(df) <= get_broadcast_threshold(df):
        return add_positions(df, *keys)

    partitioned = materialize(
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df), *order_columns([*keys, value_col, "_range"])
        )
        .withColumn("_range", F.spark_partition_id())
    ).withColumn("_group", F.struct(*keys))
    over_group = "OVER (PARTITION BY _group {})".format
    # A partition shares at most two groups with other partitions, which bounds the broadcast size.
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*aliased_columns(_own=f"count({value_col})"))
        .select(
            "_group",
            "_range",
            *aliased_columns(
                _before=f"sum(_own) {over_group('ORDER BY _range')} - _own",
                _elsewhere=f"sum(_own) {over_group('')} - _own",
            ),
        )
        .filter("_elsewhere > 0")
    )
    adjusted_cols = aliased_columns(
        value_position="value_position + coalesce(_before, 0)",
        value_count="value_count + coalesce(_elsewhere, 0)",
    )
    return (
        add_positions(partitioned, *keys, "_range")
        .join(F.broadcast(offsets), ["_group", "_range"], "left")
        .select(*df.columns, *adjusted_cols)
    )


def percentile_expr(value_col: str, quantile: float) -> str:
    """Build a discrete percentile aggregate over the output of :func:`with_positions`.

    It yields the smallest value whose cumulative share reaches ``quantile``, or null if the group
    has no values.
    """
    position = f"greatest(ceil({quantile!r}BD * value_count), 1)"
    return f"max(IF(value_position = {position}, {value_col}, NULL))"
