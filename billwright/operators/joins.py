"""Skew-aware lookup joins for large tables where one key may account for a third of the rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from billwright.functions.columns import quoted
from billwright.sources.schemas import create_literal_df

# Tables up to this size, such as a tariff, are broadcast even if auto-broadcast is disabled.
NEGLIGIBLE_BYTES = 16 * 2**10

# Target on-disk input size for a task that sorts or aggregates in memory.
TASK_BYTES = 8 * 2**20

# Column holding each row's salt bucket when a join salts hot keys.
SALT_COLUMN = "_salt"

# Conservative estimate of the ratio of a table's in-memory size to its Parquet size.
_COMPRESSION_RATIO = 32

# Hot key detection samples about this much source data, subject to the minimum fraction.
_SAMPLE_BYTES = 16 * 2**20
_MIN_SAMPLE_FRACTION = 1e-4
_ROW_GROUP_BYTES = 128 * 2**20
_UNKNOWN_BYTES = 2**63 - 1
_PRIMITIVE_TYPES = (NumericType, StringType, DateType, TimestampType)


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's sources, treating unknown sizes as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate in-memory size by running a Spark job over the variable-length columns."""
    size_exprs = (
        _value_size_expr(quoted(field.name), field.dataType) for field in rows.schema
    )
    return rows.selectExpr(
        f"coalesce(sum({' + '.join(['8L', *size_exprs])}), 0)"
    ).first()[0]


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes, at least ``NEGLIGIBLE_BYTES``."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return max(conf.autoBroadcastJoinThreshold(), NEGLIGIBLE_BYTES)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a DataFrame's uncompressed size is within the broadcast threshold.

    Measurement is skipped if the sources are very small or already exceed the threshold, so first
    materialize any DataFrame that heavily filters a large table or multiplies rows.
    """
    return _fits_size_limit(lookup, get_broadcast_threshold(lookup))


def fits_task(rows: DataFrame, num_copies: int) -> bool:
    """Return whether ``num_copies`` uncompressed copies of a DataFrame fit in ``TASK_BYTES``."""
    return _fits_size_limit(rows, TASK_BYTES // num_copies)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(
    rows: DataFrame, *key: str, task_bytes: int = 0
) -> DataFrame:
    """Repartition a small input across all cores by a unique key before expensive per-row work.

    Read parallelism is limited by the number of Parquet row groups. Large inputs are returned
    unchanged. When writing files, set ``task_bytes`` to the minimum on-disk size per task.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = source_bytes(rows)
    tasks = min(cores, size // task_bytes) if task_bytes else cores
    return (
        rows.repartition(tasks, *key)
        if tasks > 1 and size < cores * _ROW_GROUP_BYTES
        else rows
    )


def estimate_partition_count(*dfs: DataFrame) -> int | None:
    """Return the partition count at ``TASK_BYTES`` each if it exceeds the core count, else None.

    By default, Spark coalesces shuffle partitions by compressed size, but narrow rows take many
    times that in memory. Sources of unknown size still return None, deferring to Spark.
    """
    size = sum(map(source_bytes, dfs))
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return (
        ceil(size / TASK_BYTES) if cores * TASK_BYTES < size < _UNKNOWN_BYTES else None
    )


def repartition_large_input(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a large input before aggregating or ranking, assuming few rows per key.

    The number of partitions comes from :func:`estimate_partition_count`.
    """
    tasks = estimate_partition_count(rows)
    return rows.repartition(tasks, *key) if tasks else rows


def join_with_sized_partitions(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys with few rows each, using :func:`estimate_partition_count` for large inputs."""
    return _repartition_and_join(
        estimate_partition_count(left, right), left, right, keys, how
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    profile: DataFrame | None = None,
    tasks: int | None = None,
    keep_salt: bool = False,
) -> DataFrame:
    """Perform a skew-aware ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    A small lookup table is broadcast. Otherwise each hot key is salted in proportion to its share
    of the fact rows, and only the lookup rows for those keys are replicated.

    Hot keys are detected on ``profile``, which defaults to ``facts``. Pass a cheaper DataFrame with
    the same keys if available, and always a static one for streaming input. ``tasks`` sets the
    partition count of a shuffle join, which Spark chooses otherwise. Neither affects the result.

    With ``keep_salt``, the facts are shuffled into ``tasks`` partitions regardless of the lookup
    size, and the result includes ``SALT_COLUMN`` if any key was salted. Grouping by the join keys
    and that column then needs no further shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how}")
    keys = list(keys)
    if not keep_salt and fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    use_hash_join = tasks and source_bytes(lookup) <= tasks * TASK_BYTES
    if not use_hash_join and source_bytes(lookup) <= get_broadcast_threshold(lookup):
        # Force a sort-merge join, or Spark would still broadcast based on the compressed size.
        lookup = lookup.hint("merge")

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        # A shuffle hash join avoids sorting the facts. Hints apply to the nearest join, so add
        # this one after the join that looks up the salt bucket counts.
        return _repartition_and_join(
            tasks, left, right.hint("shuffle_hash") if use_hash_join else right, on, how
        )

    salt_counts = hot_keys(facts if profile is None else profile, keys, tasks)
    if not salt_counts:
        return shuffle_join(facts, lookup, keys)

    salt_counts_df = create_literal_df(
        facts.sparkSession, salt_counts.items(), "_key_hash BIGINT, _slices INT"
    )

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        with_counts = rows.join(
            F.broadcast(salt_counts_df),
            F.expr(f"{_key_hash(keys)} = _key_hash"),
            "left",
        )
        return with_counts.withColumn(SALT_COLUMN, F.expr(salt_expr)).drop(
            "_key_hash", "_slices"
        )

    salted_facts = add_salt(
        facts, f"IF(_slices IS NULL, 0, pmod({_row_hash(facts, keys)}, _slices))"
    )
    salted_lookup = add_salt(lookup, "explode(sequence(0, coalesce(_slices, 1) - 1))")
    result = shuffle_join(salted_facts, salted_lookup, [*keys, SALT_COLUMN])
    return result if keep_salt else result.drop(SALT_COLUMN)


def hot_keys(
    facts: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> dict[int, int]:
    """Return salt bucket counts by key hash for keys larger than an average shuffle partition.

    There are fewer such keys than partitions, which bounds the data collected and broadcast.
    """
    num_partitions = tasks or get_shuffle_partitions(facts)
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(source_bytes(facts), 1))
    )
    sample = facts.sample(fraction, seed=0).selectExpr(f"{_key_hash(keys)} AS key_hash")
    top_counts = dict(
        sample.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    sample_size = top_counts.pop(None, 0)
    # Use several buckets per partition's worth of rows to limit skew when buckets hash to one task.
    return {
        key_hash: ceil(4 * num_partitions * count / sample_size)
        for key_hash, count in top_counts.items()
        if count * num_partitions > sample_size
    }


def _fits_size_limit(rows: DataFrame, limit: int) -> bool:
    source_size = source_bytes(rows)
    if source_size <= max(limit / _COMPRESSION_RATIO, NEGLIGIBLE_BYTES):
        return True
    return source_size <= limit and estimate_size_bytes(rows) <= limit


def _repartition_and_join(
    tasks: int | None, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    if tasks:
        left = left.repartition(tasks, *keys)
        right = right.repartition(tasks, *keys)
    return left.join(right, list(keys), how)


def _row_hash(facts: DataFrame, keys: Sequence[str]) -> str:
    """Build a hash expression that varies within a key and, unlike ``rand()``, is stable on retry.

    Up to three primitive columns distinguish rows within an input partition, and the partition id
    distinguishes exact duplicates across partitions.
    """
    primitive_columns = [
        f.name for f in facts.schema if isinstance(f.dataType, _PRIMITIVE_TYPES)
    ]
    hash_columns = [quoted(name) for name in primitive_columns if name not in keys][:3]
    return f"hash({', '.join(['spark_partition_id()', *hash_columns])})"


def _key_hash(keys: Sequence[str]) -> str:
    """Build a key hash expression that gives the same hash for equal INT and BIGINT values."""
    return f"xxhash64({', '.join(f'CAST({key} AS STRING)' for key in keys)})"


def _value_size_expr(value: str, kind: DataType) -> str:
    """Build an expression for a value's size in a Spark row: 8 bytes plus variable-length data."""
    if isinstance(kind, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        size_exprs = (
            _value_size_expr(f"{value}.{quoted(f.name)}", f.dataType) for f in kind
        )
        return " + ".join(["16", *size_exprs])
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _value_size_expr(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        element_size = _value_size_expr("member", kind.elementType)
        return f"16 + coalesce(aggregate({value}, 0L, (total, member) -> total + {element_size}), 0)"
    return "8"
