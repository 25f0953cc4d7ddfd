"""Shard assignment using consistent hashing with bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018).
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.errors import ConfigurationError
from billwright.functions.columns import quoted
from billwright.llm.frames import pack_rows, with_global_rank, unpack_rows
from billwright.sources.schemas import create_literal_df

_RING_BITS = 63


class RankRange(NamedTuple):
    """A contiguous range of global row ranks within one arc of the hash ring."""

    arc: int
    first: int
    length: int


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str,
    *,
    id_col: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Each shard has ``virtual_nodes`` nodes on a hash ring. A row is assigned to the first node
    clockwise from the hash of its ``key``, skipping nodes whose shards are full. With zero
    ``slack``, shard row counts differ by at most one. Otherwise a shard holds up to ``1 + slack``
    times the mean, which further reduces the number of rows reassigned when a shard is added.

    Rows with the same key get consecutive slots ordered by ``id_col``; nulls count as one key. A key
    is split only when a shard reaches capacity, so a heavily skewed key spans several shards.
    Duplicate rows each get their own slot. Empty input returns an empty result.

    Only the ring and one count per arc are collected and broadcast, regardless of input size.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ConfigurationError(
            "shards and virtual_nodes must be positive, slack not negative"
        )
    spark = df.sparkSession
    node_positions, node_shards = zip(
        *build_hash_ring(spark, shards, virtual_nodes), strict=True
    )
    keyed = pack_rows(df, position=_ring_position(quoted(key)), row_id=quoted(id_col))
    ranked = _with_arc(with_global_rank(keyed, "position", "row_id"), node_positions)

    ranges = sorted(
        map(
            RankRange._make,
            ranked.groupBy("arc").agg(F.min("rank"), F.count("*")).collect(),
        )
    )
    capacities = _shard_capacities(
        sum(rank_range.length for rank_range in ranges), shards, slack
    )
    range_assignments = create_literal_df(
        spark,
        _assign_ranges_to_shards(ranges, node_shards, capacities),
        "arc INT, first BIGINT, length BIGINT, shard INT, first_slot BIGINT",
    )
    sharded_df = (
        ranked.join(F.broadcast(range_assignments), "arc")
        .filter("rank >= first AND rank < first + length")
        .withColumn("slot", F.expr("first_slot + rank - first"))
    )
    return unpack_rows(sharded_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard.

    Rows are sorted by slot within each shard, and large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return sorted ``(position, shard)`` virtual nodes. Adding shards never moves existing nodes."""
    shard = f"id DIV {virtual_nodes:d}"
    node = f"id % {virtual_nodes:d}"
    nodes = spark.range(shards * virtual_nodes, numPartitions=1)
    return sorted(
        map(
            tuple, nodes.selectExpr(_ring_position(f"{shard}, {node}"), shard).collect()
        )
    )


def _ring_position(key_sql: str) -> str:
    return f"shiftrightunsigned(xxhash64({key_sql}), {64 - _RING_BITS})"


def _with_arc(df: DataFrame, node_positions: Sequence[int]) -> DataFrame:
    """Add ``arc``, the number of virtual nodes before a row's ring position.

    The ring is split into equal-width buckets, about one per arc, to make this an equi-join.
    """
    shift = _RING_BITS - len(node_positions).bit_length()
    arcs = [
        (bucket, arc, low, high)
        for arc, (low, high) in enumerate(
            pairwise([-1, *node_positions, 2**_RING_BITS - 1])
        )
        for bucket in range((low + 1) >> shift, (high >> shift) + 1)
    ]
    arcs_df = create_literal_df(
        df.sparkSession, arcs, "cell BIGINT, arc INT, low BIGINT, high BIGINT"
    )
    return (
        df.withColumn("cell", F.shiftright("position", shift))
        .join(F.broadcast(arcs_df), "cell")
        .filter("position > low AND position <= high")
        .select(*df.columns, "arc")
    )


def _shard_capacities(num_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [ceil((1 + slack) * num_rows / shards)] * shards
    return [num_rows // shards + (shard < num_rows % shards) for shard in range(shards)]


def _assign_ranges_to_shards(
    ranges: Iterable[RankRange], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Split ranges to fit shard capacities and yield each subrange with its shard and first slot.

    Every range tries its primary node first, so overflow never displaces rows from their primary.
    """
    loads = [0] * len(capacities)
    pending, probe_offset = list(ranges), 0
    while pending:
        overflow = []
        for arc, first_rank, length in pending:
            shard = node_shards[(arc + probe_offset) % len(node_shards)]
            num_assigned = min(length, capacities[shard] - loads[shard])
            if num_assigned:
                yield arc, first_rank, num_assigned, shard, loads[shard]
                loads[shard] += num_assigned
            if num_assigned < length:
                overflow.append(
                    RankRange(arc, first_rank + num_assigned, length - num_assigned)
                )
        pending, probe_offset = overflow, probe_offset + 1
