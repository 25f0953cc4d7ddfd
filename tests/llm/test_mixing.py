"""Tests for source mixing: hand-computed targets and how closely the samples match them."""

from collections import Counter
from random import Random

import pytest

from billwright.errors import ConfigurationError
from billwright.llm import mixing
from tests.building import make_df, physical_plan, values
from tests.llm import corpus
from tests.llm.corpus import documents, prose


def weights(spark, **by_source):
    return make_df(spark, "source STRING, weight DOUBLE", by_source.items())


@pytest.fixture(scope="module")
def docs(spark):
    """Build sources of 100, 800 and 9,100 words from ten-word documents."""
    sources = ["tiny"] * 10 + ["small"] * 80 + ["huge"] * 910
    return documents(
        spark, [(n, prose(n, 10), source) for n, source in enumerate(sources)]
    )


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark, docs, either_join):
    # Initial targets are 6,000, 2,000 and 2,000. Once tiny is clamped, small exceeds its cap too.
    mixed_df = mixing.mix_sources(docs, weights(spark, tiny=3, small=1, huge=1))
    assert set(values(mixed_df, "source", "source_size", "target")) == {
        ("tiny", 100, 300),
        ("small", 800, 2400),
        ("huge", 9100, 7300),
    }
    assert Counter(values(mixed_df, "source", "repeats")) == {
        ("tiny", 3): 10,
        ("small", 3): 80,
        ("huge", 1): 730,
        ("huge", 0): 180,
    }
    assert "Python" not in physical_plan(mixed_df)


def test_each_source_is_within_half_a_document_of_target(spark):
    rows = [(n, prose(n, 1 + n * n % 97), f"s{n % 7}") for n in range(400)]
    docs = documents(spark, rows)
    mixed_df = mixing.mix_sources(docs, mixing.cyclic_weights(docs, [1, 2, 3]))
    sampled_words = Counter()
    for source, source_size, target, size, repeats in values(
        mixed_df, "source", "source_size", "target", "size", "repeats"
    ):
        sampled_words[source, target] += size * repeats
        assert repeats - int(target / source_size) in (0, 1)
    assert all(
        abs(words - target) <= 97 / 2 for (_, target), words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(len(r[1].split()) for r in rows)
    )


def reference_targets(sizes, source_weights, max_epochs):
    """Compute targets by clamping and redistributing the excess until none exceeds its cap."""
    targets = {}
    while True:
        uncapped = sizes.keys() - targets.keys()
        scale = (sizes.total() - sum(targets.values())) / sum(
            source_weights[source] for source in uncapped
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if scale * source_weights[s] > max_epochs * sizes[s]
        }
        if not capped:
            return targets | {
                source: scale * source_weights[source] for source in uncapped
            }
        targets |= capped


def test_mix_matches_reference_on_random_sources(spark):
    rng = Random(1)
    source_weights = {f"s{n}": rng.uniform(0.5, 5) for n in range(9)}
    sources = [
        *source_weights,
        *rng.choices(list(source_weights), [2**n for n in range(9)], k=500),
    ]
    rows = [
        (n, prose(n, rng.randint(1, 50)), source) for n, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    hashed_rows = values(
        docs, "xxhash64(0, doc_id, text) >>> 2", "doc_id", "source", mixing.WORD_COUNT
    )
    sizes = sum(
        (Counter({source: size}) for *_, source, size in hashed_rows), Counter()
    )
    targets = reference_targets(sizes, source_weights, 3)
    remaining = {source: targets[source] % sizes[source] for source in source_weights}
    expected = []
    for _, doc_id, source, size in hashed_rows:
        repeats = targets[source] // sizes[source] + (size / 2 <= remaining[source])
        expected.append((doc_id, pytest.approx(targets[source]), repeats))
        remaining[source] -= size
    mixed_df = mixing.mix_sources(docs, weights(spark, **source_weights))
    assert values(mixed_df, "doc_id", "target", "repeats") == sorted(expected)


def test_sampling_cutoff_is_exact_within_large_strata(spark, docs, monkeypatch):
    weights_df = weights(spark, tiny=1, small=10, huge=50)
    baseline = values(mixing.mix_sources(docs, weights_df), "doc_id", "repeats")
    monkeypatch.setattr(mixing, "_NARROWING", (62, 60, 0))
    assert (
        values(mixing.mix_sources(docs.repartition(7), weights_df), "doc_id", "repeats")
        == baseline
    )
    assert (
        values(mixing.mix_sources(docs, weights_df, seed=1), "doc_id", "repeats")
        != baseline
    )


def test_infeasible_total_saturates_caps_and_skips_unweighted_sources(spark, docs):
    mixed_df = mixing.mix_sources(
        docs, weights(spark, tiny=1, small=-1), total=1e9, max_epochs=2
    )
    assert set(values(mixed_df, "source", "repeats")) == {
        ("tiny", 2),
        ("small", 0),
        ("huge", 0),
    }
    copies = values(mixing.repeat_documents(mixed_df), "doc_id", "epoch")
    assert copies == [(doc_id, epoch) for doc_id in range(10) for epoch in (0, 1)]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["", "B", "a", "src10", "src2", "￿", "😀", None]
    docs = documents(spark, [(n, "x", source) for n, source in enumerate(sources * 2)])
    source_weights = dict(values(mixing.cyclic_weights(docs, [1, 2, 3])))
    assert [source_weights[source] for source in sources] == [1, 2, 3, 1, 2, 3, 1, 2]


def test_counts_all_edge_case_rows(spark):
    docs = corpus.with_clashing_columns(documents(spark, corpus.make_edge_case_rows()))
    mixed_df = mixing.mix_sources(docs, mixing.cyclic_weights(docs, [1]))
    corpus.assert_passed_through(mixed_df, "size", "target")
    assert values(mixed_df, "size") == [0, 0, 0, 0, 3, 60, 60, 60, 60, 60, 100_000]
    assert values(mixed_df.filter("source IS NULL"), "target", "repeats") == [
        (180, 3),
        (180, 3),
    ]
    assert len(set(values(mixed_df.filter("doc_id = 4"), "repeats"))) == 1


def test_handles_empty_input_and_rejects_zero_max_epochs(spark):
    docs = documents(spark, [])
    assert mixing.mix_sources(docs, mixing.cyclic_weights(docs, [1])).isEmpty()
    with pytest.raises(ConfigurationError):
        mixing.mix_sources(docs, weights(spark), max_epochs=0)
