"""Tests for the built-in corpus queries on the sample tables."""

import zlib
from collections import Counter

import pytest

from billwright.llm import queries
from billwright.queries.duckdb_sql import load_duckdb_sql
from billwright.sources.inputs import Inputs
from tests.building import values
from tests.comparing import assert_same_result, run_in_duckdb
from tests.llm.corpus import documents
from tests.llm.test_simhash import reference_fingerprint


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "archived_pages", "benchmark_overlap"]
)
def test_query_matches_duckdb_sql(spark, data_dir, name):
    expected = run_in_duckdb(load_duckdb_sql(name, queries.SQL_FOLDER), data_dir)
    assert_same_result(getattr(queries, name)(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, corpus_folder, query, label
):
    inputs = Inputs(spark, data_dir)
    true_labels = dict(
        values(inputs.read_as_stored("labels").dropna(subset=label), "doc_id", label)
    )
    predictions = values(
        query(spark, data_dir), "doc_id", "held_out", "predicted", "score"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    correct = [
        true_labels[doc_id] == predicted
        for doc_id, held_out, predicted, _ in predictions
        if held_out and doc_id in true_labels
    ]
    assert sum(correct) >= 0.95 * len(correct)

    train_labels_df = inputs.read_as_stored("labels").filter(
        "crc32(string(doc_id)) % 5 > 0"
    )
    folder = corpus_folder(
        documents=inputs.read_as_stored("documents").repartition(2),
        labels=train_labels_df,
    )
    rerun_scores = [
        score for _, score in values(query(spark, folder), "doc_id", "score")
    ]
    assert rerun_scores == pytest.approx([score for *_, score in predictions], abs=1e-6)


def test_source_mix_approximately_preserves_total_word_count(spark, data_dir):
    rows = values(queries.source_mix(spark, data_dir), "size", "taken")
    assert all(
        sampled_words in (0, size, 2 * size, 3 * size) for size, sampled_words in rows
    )
    total_words, sampled_words = map(sum, zip(*rows, strict=True))
    assert sampled_words == pytest.approx(total_words, rel=0.03)


def test_shard_checksums_and_simhash_fingerprints(spark, corpus_folder):
    texts = [None, "", "Größe 📱", *(f"word {n}" for n in range(80))]
    folder = corpus_folder(documents=documents(spark, texts))
    shards_df = queries.document_shards(spark, folder)
    assert values(shards_df, "doc_id", "size", "text_crc32", "law", "grown_shard")[
        :3
    ] == [
        (0, 16, 0, "rows", None),
        (1, 16, 0, "rows", None),
        (2, 28, zlib.crc32(texts[2].encode()), "rows", None),
    ]
    assert Counter(Counter(values(shards_df, "shard")).values()) == {2: 37, 3: 3}
    assert values(queries.simhash_groups(spark, folder), "doc_id", "fingerprint") == [
        (doc_id, f"{reference_fingerprint(text):016x}")
        for doc_id, text in enumerate(texts)
    ]


def test_page_is_blocked_by_its_canonical_url(spark, corpus_folder):
    mirror_page = (1, "http://a.net/x", '<link rel="canonical" href="//b.com/de/x">')
    verdicts_df = queries.url_verdicts(
        spark, corpus_folder(pages=[mirror_page, (2, "http://b.com/fr/", None)])
    )
    assert values(verdicts_df) == [
        (1, "a.net", "/x", None, "block", "b.com/de/x"),
        (2, "b.com", "/fr/", "com/fr/", "allow", None),
    ]


def test_deduplicated_lines_are_unique(spark, data_dir):
    texts = values(queries.deduplicated_lines(spark, data_dir).dropna(), "text")
    lines = [line for text in texts for line in text.split("\n") if line.strip()]
    assert len(set(lines)) == len(lines) > len(texts)
