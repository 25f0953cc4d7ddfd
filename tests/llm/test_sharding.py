"""Tests for sharding: balance, hash ring probing and row movement when a shard is added."""

from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from billwright.errors import ConfigurationError
from billwright.llm import sharding
from tests.building import physical_plan, values
from tests.llm import corpus
from tests.llm.corpus import documents


def numbered(spark, num_rows, key="id"):
    return spark.range(num_rows).selectExpr("id AS doc_id", f"{key} AS key")


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in values(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


def test_shard_assignment_matches_sequential_reference(spark):
    df = numbered(spark, 1003, key="IF(id % 3 = 0, -1, id DIV 2)")
    ring_positions, ring_shards = zip(
        *sharding.build_hash_ring(spark, 10, 8), strict=True
    )
    pending = values(df, "shiftrightunsigned(xxhash64(key), 1)", "doc_id")
    loads, expected, probe_offset = Counter(), [], 0
    while pending:
        overflow = []
        for position, doc_id in pending:
            shard = ring_shards[
                (bisect_left(ring_positions, position) + probe_offset)
                % len(ring_positions)
            ]
            if loads[shard] < 100 + (shard < 3):
                expected.append((doc_id, shard, loads[shard]))
                loads[shard] += 1
            else:
                overflow.append((position, doc_id))
        pending, probe_offset = overflow, probe_offset + 1

    sharded_df = sharding.assign_shards(df.repartition(5), 10, "key", virtual_nodes=8)
    assert values(sharded_df, "doc_id", "shard", "slot") == sorted(expected)
    assert set(assert_contiguous_slots(sharded_df).values()) == {100, 101}
    assert "Python" not in physical_plan(sharded_df)


@pytest.mark.parametrize(("slack", "moving"), [(0.0, 0.15), (0.2, 0.07)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, moving):
    df = numbered(spark, 20_000)
    before_df, after_df = (
        sharding.assign_shards(df, n, "key", slack=slack) for n in (20, 21)
    )
    assert max(assert_contiguous_slots(before_df).values()) <= 1000 * (1 + slack)
    reassigned = set(values(after_df, "doc_id", "shard")) - set(
        values(before_df, "doc_id", "shard")
    )
    assert len(reassigned) < moving * 20_000


def test_equal_keys_are_colocated_unless_shard_is_full(spark):
    sharded_df = sharding.assign_shards(
        numbered(spark, 4000, key="id DIV 7"), 10, "key"
    )
    assert len(set(values(sharded_df, "key", "shard"))) < 572 + 10


def test_written_shards_are_in_slot_order(spark, tmp_path):
    folder = str(tmp_path / "shards")
    sharding.write_shards(sharding.assign_shards(numbered(spark, 90), 3, "key"), folder)
    assert [row.slot for row in spark.read.parquet(f"{folder}/shard=2").collect()] == [
        *range(30)
    ]


def test_assigns_all_edge_case_rows_with_more_shards_than_rows(spark):
    docs = corpus.with_clashing_columns(documents(spark, corpus.make_edge_case_rows()))
    sharded_df = sharding.assign_shards(docs, 40, "text")
    corpus.assert_passed_through(sharded_df, "shard")
    assert values(sharded_df, "doc_id", "text") == values(docs, "doc_id", "text")
    assert assert_contiguous_slots(sharded_df) == dict.fromkeys(range(11), 1)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert sharding.assign_shards(documents(spark, []), 4, "text").isEmpty()
    with pytest.raises(ConfigurationError):
        sharding.assign_shards(documents(spark, []), 0, "text")
