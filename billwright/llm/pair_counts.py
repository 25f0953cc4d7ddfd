"""Corpus-wide token id pair counts, stored as dense vectors indexed by minimal perfect hashes.

Distinct pairs are sharded by their first id, and each shard's hash is built by a single task.
Partial counts are then converted to dense vectors and summed by tree aggregation. This avoids skew
from pairs that occur in every document, and no task sums more than a few vectors.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.llm.frames import checkpoint
from billwright.llm.perfect_hash import PerfectHash
from billwright.llm.token_groups import ID_BITS, ID_MASK

SHARD_GROUP_BYTES = 64 * 2**20

_HASH_SCHEMA = (
    "shard BIGINT, levels ARRAY<BIGINT>, bits ARRAY<BIGINT>, pairs ARRAY<BIGINT>"
)
_VECTOR_SCHEMA = "shard BIGINT, counts ARRAY<BIGINT>"
_BYTES_PER_PAIR = 17
_FAN_IN = 8


@dataclass(frozen=True)
class PairCounts:
    """Sharded counts. Each ``table`` row has a shard's hash, and ``pairs`` and ``counts`` by slot."""

    table: DataFrame
    shards: int
    pairs: int

    def rows(self) -> DataFrame:
        """Return one row per pair, with ``a_id``, ``b_id`` and ``count``."""
        return self.table.selectExpr("inline(arrays_zip(pairs, counts))").selectExpr(
            f"shiftright(pairs, {ID_BITS}) AS a_id",
            f"pairs & {ID_MASK} AS b_id",
            "counts AS count",
        )

    def lots(self, group_bytes: int) -> Iterator[Broadcast]:
        """Broadcast all shards in groups of about ``group_bytes``, as :class:`ShardGroup` arguments."""
        num_groups = min(
            max(ceil(self.pairs * _BYTES_PER_PAIR / group_bytes), 1), self.shards
        )
        for group_id in range(num_groups):
            group_table = self.table.filter(
                f"shard % {num_groups} = {group_id}"
            ).toArrow()
            yield self.table.sparkSession.sparkContext.broadcast(
                (group_table, self.shards)
            )


class ShardGroup:
    """A task-local subset of the shards, with their slots concatenated into one index range."""

    def __init__(self, table: pa.Table, num_shards: int):
        self.table, self.shards = table, num_shards
        self.offsets = np.append(
            0, np.cumsum(pc.list_value_length(table["pairs"]).to_numpy())
        )
        hash_rows = zip(table["levels"], table["bits"], table["pairs"], strict=True)
        self._hashes = [
            PerfectHash(*(field.values.to_numpy() for field in row))
            for row in hash_rows
        ]

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        """Return the slot of each pair, or -1 if it is unknown or belongs to another shard group."""
        encoded = pa.array(pairs).dictionary_encode()
        distinct_pairs = encoded.dictionary.to_numpy()
        pair_shards = (distinct_pairs >> ID_BITS) % self.shards
        slots = np.full(len(distinct_pairs), -1)
        shard_ids = self.table["shard"].to_numpy()
        for shard, offset, perfect_hash in zip(
            shard_ids, self.offsets[:-1], self._hashes, strict=True
        ):
            pair_indices = np.flatnonzero(pair_shards == shard)
            local_slots = perfect_hash.slots(distinct_pairs[pair_indices])
            slots[pair_indices] = np.where(local_slots < 0, -1, offset + local_slots)
        return slots[encoded.indices.to_numpy()]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's count and whether it is the maximum for its first id.

        Slot -1 is a sentinel that holds 0 and False.
        """
        pairs, counts = (
            pc.list_flatten(self.table[name]).to_numpy() for name in ("pairs", "counts")
        )
        first_ids = pairs >> ID_BITS
        max_counts = np.zeros(first_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, first_ids, counts)
        return np.append(counts, 0), np.append(counts == max_counts[first_ids], False)


def aggregate_pair_counts(
    partial_counts: DataFrame, pairs_per_shard: int, group_bytes: int
) -> PairCounts:
    """Sum materialized (``pair``, ``count``) rows into shards of about ``pairs_per_shard`` pairs."""
    distinct_pairs = checkpoint(partial_counts.select("pair").distinct())
    num_pairs = distinct_pairs.count()
    num_shards = max(ceil(num_pairs / pairs_per_shard), 1)
    hashes = checkpoint(
        distinct_pairs.selectExpr(
            f"shiftright(pair, {ID_BITS}) % {num_shards} AS shard", "pair"
        )
        .groupBy("shard")
        .applyInArrow(_build_hash, _HASH_SCHEMA)
    )
    shard_groups = PairCounts(hashes, num_shards, num_pairs).lots(group_bytes)
    vectors = reduce(
        DataFrame.union,
        (_build_dense_vectors(partial_counts, group) for group in shard_groups),
    )
    num_nodes = partial_counts.rdd.getNumPartitions()
    while num_nodes > 1:
        num_nodes = ceil(num_nodes / _FAN_IN)
        parents = vectors.withColumn("node", F.expr(f"node % {num_nodes}")).groupBy(
            "shard", "node"
        )
        vectors = parents.applyInArrow(_add_vectors, f"{_VECTOR_SCHEMA}, node INT")
    table = hashes.join(vectors.drop("node").hint("merge"), "shard")
    return PairCounts(checkpoint(table), num_shards, num_pairs)


def _build_hash(shard: pa.Table) -> pa.Table:
    perfect_hash = PerfectHash.build(shard["pair"].to_numpy())
    arrays = {
        "levels": [perfect_hash.levels],
        "bits": [perfect_hash.bits],
        "pairs": [perfect_hash.keys],
    }
    return pa.table({"shard": shard["shard"][:1], **arrays})


def _build_dense_vectors(
    partial_counts: DataFrame, group_broadcast: Broadcast
) -> DataFrame:
    """Build the aggregation tree's leaves: one vector per partition (``node``) and group shard."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = ShardGroup(*group_broadcast.value)
        # Pairs from other shard groups map to slot -1, an extra element that is discarded.
        counts = np.zeros(group.offsets[-1] + 1, np.int64)
        for batch in batches:
            np.add.at(
                counts, group.slots(batch["pair"].to_numpy()), batch["count"].to_numpy()
            )
        vectors = pa.ListArray.from_arrays(group.offsets.astype(np.int32), counts[:-1])
        yield from pa.table(
            {"shard": group.table["shard"], "counts": vectors}
        ).to_batches()

    return partial_counts.mapInArrow(sum_partition, _VECTOR_SCHEMA).withColumn(
        "node", F.spark_partition_id()
    )


def _add_vectors(vectors: pa.Table) -> pa.Table:
    total = (
        pc.list_flatten(vectors["counts"])
        .to_numpy()
        .reshape(len(vectors), -1)
        .sum(axis=0)
    )
    return pa.table(
        {"shard": vectors["shard"][:1], "counts": [total], "node": vectors["node"][:1]}
    )
