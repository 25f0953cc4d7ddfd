"""Deduplicate, rank and number rows without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import (
    aliased_columns,
    order_clause,
    order_columns,
    quoted,
)
from billwright.operators.joins import (
    get_broadcast_threshold,
    hot_keys,
    get_shuffle_partitions,
    source_bytes,
)
from billwright.sources.scratch import materialize

_COPIES_PER_TASK = 100_000


def dedupe_keys(rows: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Deduplicate on each key in turn, keeping the row with the lowest ``row_id``.

    ``row_id`` must be unique. Null keys never count as duplicates: each such row forms its own
    group, which also spreads those rows across all partitions.
    """
    columns = rows.columns
    for key in keys:
        agg_exprs = {
            name: f"min_by({quoted(name)}, {row_id})" for name in columns if name != key
        }
        null_key_salt = aliased_columns(_alone=f"IF({key} IS NULL, {row_id}, NULL)")
        rows = rows.groupBy(key, *null_key_salt).agg(*aliased_columns(**agg_exprs))
    return rows.select(*columns)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the highest ``order_by``, breaking ties on the other columns.

    Nulls sort lowest. This uses an aggregate, so each task shuffles only one row per key.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    fields = ", ".join(map(quoted, [*order_by, *other_cols]))
    latest = rows.groupBy(*keys).agg(*aliased_columns(_latest=f"max(struct({fields}))"))
    return latest.selectExpr(
        *(
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in rows.columns
        )
    )


def update_where(rows: DataFrame, condition: str, **updates: str) -> DataFrame:
    """Return all rows, applying the column expressions in ``updates`` where ``condition`` holds."""
    return rows.withColumns(
        {
            name: F.expr(f"IF({condition}, {value}, {name})")
            for name, value in updates.items()
        }
    )


def get_top_k(
    rows: DataFrame, order_by: Sequence[str], k: int, rank: str = "row_rank"
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, ranked from 1. Each task emits at most ``k``."""
    top_rows = rows.orderBy(*order_columns(order_by)).limit(k)
    return top_rows.selectExpr(
        f"row_number() OVER ({order_clause(order_by)}) AS {rank}", "*"
    )


def get_top_k_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    k: int | None = None,
    rank: str = "row_rank",
) -> DataFrame:
    """Rank each key's rows from 1 by ``order_by`` and keep the top ``k``.

    Each task keeps at most ``k`` rows per key before the shuffle, so hot keys are safe.
    Omit ``k`` only where groups are inherently small, such as one row per month.
    """

    def rank_and_limit(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = f"PARTITION BY {', '.join(partition_cols)} {order_clause(order_by)}"
        df = df.withColumn(rank, F.expr(f"row_number() OVER ({window})"))
        return df if k is None else df.filter(f"{rank} <= {k:d}")

    # Spark applies the pre-shuffle group limit automatically only up to this threshold.
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k is not None and k > int(threshold):
        with_partition_id = rows.withColumn("_task", F.spark_partition_id())
        rows = rank_and_limit(with_partition_id, [*keys, "_task"]).drop("_task", rank)
    return rank_and_limit(rows, keys)


def with_next_value(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    profile: DataFrame,
) -> DataFrame:
    """Add ``following``: the ``value_col`` of the key's next row. ``order_by`` must be unique.

    ``profile`` is a cheap DataFrame with the same keys, used to detect skew. If it has a hot key,
    the rows are range-partitioned by ``key`` and ``order_by``, and the last row of each partition
    takes its value from the first row of the next.
    """
    lead_expr = f"lead({value_col}) OVER (PARTITION BY {{}} ORDER BY {', '.join(order_by)})".format
    if source_bytes(profile) <= get_broadcast_threshold(profile) or not hot_keys(
        profile, [key]
    ):
        return rows.select("*", *aliased_columns(following=lead_expr(key)))

    partitioned = rows.repartitionByRange(get_shuffle_partitions(rows), key, *order_by)
    materialized = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    # There is one row per partition, which bounds both the global window and the broadcast size.
    first_rows = (
        materialized.groupBy("_range")
        .agg(
            *aliased_columns(
                head=f"min(struct({key}, {', '.join(order_by)}, {value_col} AS value))"
            )
        )
        .selectExpr(
            "lag(_range) OVER (ORDER BY _range) AS _range",
            f"head.{key}",
            "head.value AS _next",
        )
    )
    return materialized.join(F.broadcast(first_rows), ["_range", key], "left").select(
        *rows.columns,
        *aliased_columns(following=f"coalesce({lead_expr(f'{key}, _range')}, _next)"),
    )


def number_duplicates(rows: DataFrame, output_col: str = "copy_number") -> DataFrame:
    """Distinguish identical rows by numbering each group of duplicates from 1.

    Duplicates are counted and then exploded in blocks, so a huge group is spread across tasks.
    """
    block_starts = f"explode(sequence(1L, _copies, {_COPIES_PER_TASK}L))"
    copy_numbers = (
        f"explode(sequence(_first, least(_first + {_COPIES_PER_TASK - 1}, _copies)))"
    )
    return (
        rows.groupBy(*rows.columns)
        .agg(*aliased_columns(_copies="count(*)"))
        .withColumn("_first", F.expr(block_starts))
        .repartition(get_shuffle_partitions(rows), *rows.columns, "_first")
        .select(*rows.columns, *aliased_columns(**{output_col: copy_numbers}))
    )


def with_grand_total(groups: DataFrame, label_col: str, scope: str) -> DataFrame:
    """Add a grand total row, which is present even when ``groups`` is empty.

    ``groups`` contains ``label_col`` and additive measures. ``row_scope`` is ``scope`` on its
    rows and ``all`` on the total row, whose label is ``ALL``.
    """
    measure_types = {
        f.name: f.dataType.simpleString() for f in groups.schema if f.name != label_col
    }
    group_fields = f"'{scope}' AS row_scope, {label_col}"
    total_fields = f"'all' AS row_scope, 'ALL' AS {label_col}"
    exploded = groups.selectExpr(
        f"inline(array(struct({group_fields}), struct({total_fields})))", *measure_types
    )
    zeros = ", ".join(f"0 AS {name}" for name in measure_types)
    sum_exprs = {
        name: f"CAST(sum({name}) AS {dtype})" for name, dtype in measure_types.items()
    }
    return (
        exploded.unionByName(groups.sparkSession.sql(f"SELECT {total_fields}, {zeros}"))
        .groupBy("row_scope", label_col)
        .agg(*aliased_columns(**sum_exprs))
    )
