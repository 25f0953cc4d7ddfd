"""Test exact top-k search against a brute-force reference."""

from math import inf, nan
from unittest.mock import Mock

import numpy as np
import pytest

from billwright.llm import block_search
from tests.building import make_df, values
from tests.llm.corpus import with_clashing_columns


def make_vectors_df(spark, vectors_by_id):
    return make_df(spark, "vec_id BIGINT, vector ARRAY<BIGINT>", vectors_by_id.items())


def brute_force_search(index, queries, k):
    hits = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in index.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return hits


@pytest.mark.parametrize("segment_blocks", [50, 4], ids=["one wave", "two waves"])
@pytest.mark.parametrize("largest", [1, 300, 10**5, 10**9], ids="up to {}".format)
def test_top_k_matches_brute_force_across_many_tiles(spark, largest, segment_blocks):
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (400, 6))
    matrix[::3] = matrix[0]
    index = dict(zip(range(-200, 200), matrix.tolist(), strict=True))
    queries = {vec_id: vector for vec_id, vector in index.items() if vec_id % 10 == 0}
    blocks = block_search.build_index(make_vectors_df(spark, index), 3, segment_blocks)
    hits_df = block_search.top_k(
        blocks, make_vectors_df(spark, queries), 5, batch_queries=16
    )
    assert values(hits_df) == brute_force_search(index, queries, 5)


@pytest.mark.parametrize(
    "shuffled", [False, True], ids=["ids by topic", "ids at random"]
)
def test_prunes_blocks_with_low_upper_bound(spark, shuffled):
    rng = np.random.default_rng(0)
    vectors = np.repeat(100 * np.eye(32, dtype=int), 64, axis=0) + rng.integers(
        -3, 4, (2048, 32)
    )
    if shuffled:
        rng.shuffle(vectors)
    index = dict(enumerate(vectors.tolist()))
    blocks = block_search.build_index(make_vectors_df(spark, index)).toArrow()
    segment = block_search.Segment(blocks, 32, 200)
    ids, scores = segment.search(vectors[700], 5, skip=700)
    assert [*zip(ids, scores)] == [
        hit[2:] for hit in brute_force_search(index, {700: index[700]}, 5)
    ]
    assert segment.blocks_scored <= 5


@pytest.mark.parametrize(("directory_bytes", "share"), [(2**20, 0.08), (20_000, 0.4)])
def test_prunes_most_segments_before_shuffle(
    spark, monkeypatch, directory_bytes, share
):
    rng = np.random.default_rng(1)
    vectors = np.repeat(100 * np.eye(32, dtype=int), 64, axis=0) + rng.integers(
        -3, 4, (2048, 32)
    )
    index = dict(enumerate(rng.permutation(vectors).tolist()))
    queries = {vec_id: index[vec_id] for vec_id in range(20)}
    blocks = block_search.build_index(make_vectors_df(spark, index), segment_blocks=2)
    search_spy = Mock(wraps=block_search._search_segments)
    monkeypatch.setattr(block_search, "_search_segments", search_spy)
    hits_df = block_search.top_k(
        blocks, make_vectors_df(spark, queries), 5, directory_bytes=directory_bytes
    )
    assert values(hits_df) == brute_force_search(index, queries, 5)
    assert (
        sum(call.args[1].count() for call in search_spy.mock_calls) <= share * 20 * 64
    )


def test_score_threshold_from_earlier_pass_prunes_blocks_but_keeps_ties(spark):
    index = {vec_id: [vec_id, 1] for vec_id in range(64)}
    blocks = block_search.build_index(
        make_vectors_df(spark, index), block_size=2
    ).toArrow()
    for min_score, expected_ids in ((64, []), (63, [63])):
        segment = block_search.Segment(blocks, 2, 1)
        ids, _ = segment.search(np.array([1, 0]), 5, None, min_score)
        assert (ids.tolist(), segment.blocks_scored) == (
            expected_ids,
            len(expected_ids),
        )


def test_pass_with_fewer_than_k_hits_sets_no_score_threshold(spark):
    index = {vec_id: [9 if vec_id % 256 == 0 else vec_id % 3] for vec_id in range(300)}
    queries = {0: [1], 1: [-1], 2: [0]}
    blocks = block_search.build_index(
        make_vectors_df(spark, index), block_size=1, segment_blocks=1
    )
    hits_df = block_search.top_k(blocks, make_vectors_df(spark, queries), 5)
    assert values(hits_df) == brute_force_search(index, queries, 5)


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (2, [0.25]),
        (3, []),
        (4, [0.5, 0.5, 9.0]),
        (4, [0.5, 0.5, 9.0]),
        *[
            (5, None),
            (6, [None, 1.0]),
            (7, [nan, 1.0]),
            (8, [-inf, 1.0]),
            (None, [1.0, 1.0]),
        ],
    ]
    input_df = with_clashing_columns(
        make_df(spark, "vec_id BIGINT, embedding ARRAY<FLOAT>", rows)
    )
    quantized_df = block_search.quantize(input_df, 256)
    index = {1: [128, -1], 2: [256], 3: [], 4: [128, 128, 2304]}
    assert dict(values(quantized_df)) == index
    hits_df = block_search.top_k(
        block_search.build_index(quantized_df, block_size=2), quantized_df, 5
    )
    assert values(hits_df) == brute_force_search(index, index, 5)


def test_self_match_is_optional_and_empty_inputs_return_no_hits(spark):
    single_df = make_vectors_df(spark, {1: [2]})
    empty_df = make_vectors_df(spark, {})
    index = block_search.build_index(single_df)
    assert values(block_search.top_k(index, single_df, 3, skip_own_id=False)) == [
        (1, 1, 1, 4)
    ]
    assert block_search.top_k(index, single_df, 3).isEmpty()
    assert block_search.top_k(index, empty_df, 3).isEmpty()
    assert block_search.top_k(
        block_search.build_index(empty_df), single_df, 3
    ).isEmpty()
