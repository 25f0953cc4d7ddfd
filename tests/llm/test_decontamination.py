"""Test suffix arrays and benchmark passage matching against a brute-force reference."""

import re
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from billwright.llm.decontamination import drop_contaminated, find_benchmark_passages
from billwright.llm.suffix_array import SuffixArray, TokenizedTexts, sort_suffixes
from tests.building import make_df, physical_plan, values
from tests.llm import corpus
from tests.llm.corpus import documents, prose


def benchmark(spark, items, id_type="BIGINT"):
    return make_df(spark, f"item_id {id_type}, text STRING", items)


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_passages(text, items, window):
    doc, passages = words(text), []
    for item_id, item in ((item_id, words(text)) for item_id, text in items):
        for start in range(len(doc)):
            for item_start in range(len(item)):
                pairs = [*zip(doc[start:], item[item_start:]), (0, 1)]
                length = next(n for n, (a, b) in enumerate(pairs) if a != b)
                extends_left = (
                    start and item_start and doc[start - 1] == item[item_start - 1]
                )
                if length >= min(window, len(item)) and not extends_left:
                    passages.append((start, length, item_id, item_start))
    return sorted(passages)


def maximal_spans(passages):
    """Return ``(start, length)`` for each passage that is not contained in a longer one."""
    spans = {(start, start + length) for start, length, *_ in passages}
    nested = {
        (a, b)
        for a, b in spans
        for c, d in spans
        if c <= a and b <= d and (a, b) != (c, d)
    }
    return sorted((start, end - start) for start, end in spans - nested)


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 3]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert sort_suffixes(np.array(tokens)).tolist() == expected


def texts_strategy(alphabet):
    text = st.lists(st.sampled_from(alphabet), max_size=25).map(" ".join)
    return st.lists(text, min_size=1, max_size=4)


@settings(deadline=None, max_examples=300)
@given(texts_strategy("aaab"), texts_strategy("aaaaaabbc"), st.integers(1, 8))
def test_overlap_matches_brute_force_for_windows_below_and_above_prefix_length(
    texts, items, window
):
    overlap = SuffixArray(TokenizedTexts(pa.array(texts))).overlap(
        TokenizedTexts(pa.array(items)), window
    )
    for doc_index, text in enumerate(texts):
        expected = reference_passages(text, enumerate(items), window)
        actual = [
            tuple(fields)
            for i, *fields in zip(*overlap.passages.values(), strict=True)
            if i == doc_index
        ]
        assert [passage[:2] for passage in actual] == maximal_spans(expected) and set(
            actual
        ) <= set(expected)
        assert overlap.items[overlap.docs == doc_index].tolist() == sorted(
            {p[2] for p in expected}
        )


def test_passages_match_brute_force_across_shards_and_benchmark_chunks(spark):
    rng = Random(3)

    def make_random_text(max_words):
        tokens = rng.choices("aBéÉ7", [8, 4, 2, 1, 1], k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in tokens)

    texts = [make_random_text(40) for _ in range(60)] + ["a " * 30]
    items = [(n, make_random_text(14)) for n in range(25)] + [
        (25, "a " * 9),
        (26, "a b unknown a a a a a"),
    ]
    tables = documents(spark, texts), benchmark(spark, items)
    matches_df = find_benchmark_passages(
        *tables, window=5, shard_bytes=150, benchmark_bytes=200
    )
    columns = ("doc_id", "n_words", "n_hit", "longest_match", "item_ids", "passages")
    for doc_id, n_words, n_hit, longest_match, item_ids, passages in values(
        matches_df, *columns
    ):
        expected = reference_passages(texts[doc_id], items, 5)
        actual = {tuple(passage.values()) for passage in passages}
        assert actual <= set(expected) and maximal_spans(actual) == maximal_spans(
            expected
        )
        assert n_words == len(words(texts[doc_id]))
        assert n_hit == len(
            {pos for start, n, *_ in expected for pos in range(start, start + n)}
        )
        assert longest_match == max((length for _, length, *_ in expected), default=0)
        assert item_ids == sorted({item_id for _, _, item_id, _ in expected})


def test_contamination_requires_ten_word_match_within_one_document(spark):
    item = [f"w{n}" for n in range(20)]
    texts = [" ".join(part) for part in (item[5:15], item[5:14], item[:5], item[5:10])]
    docs = documents(spark, [f"So: {texts[0].upper()}!", *texts[1:]]).coalesce(1)
    clean_df = drop_contaminated(
        docs, benchmark(spark, [("q-1", " ".join(item))], "STRING")
    )
    assert values(clean_df, "doc_id") == [1, 2, 3]
    assert "Exchange" not in physical_plan(clean_df)


def test_passage_count_is_bounded_by_word_count_for_repeats_and_shared_prefixes(spark):
    prefix = " ".join(f"stem{n}" for n in range(11))
    docs = documents(spark, [f"{prefix} filler " * 2000, "ha " * 200_000])
    items_df = benchmark(
        spark, [*((n, f"{prefix} q{n}") for n in range(2000)), (2000, "ha " * 2000)]
    )
    matches_df = find_benchmark_passages(docs, items_df)
    assert values(
        matches_df, "n_hit", "longest_match", "size(item_ids)", "size(passages)"
    ) == [
        (22_000, 11, 2000, 2000),
        (200_000, 2000, 1, 198_001),
    ]


def test_handles_edge_case_documents_and_items(spark):
    docs = corpus.with_clashing_columns(documents(spark, corpus.make_edge_case_rows()))
    suffix = " ".join(prose("long", 100_000).split()[-12:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, prose("twice")),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    matches_df = find_benchmark_passages(
        docs, benchmark(spark, items), shard_bytes=1000
    )
    corpus.assert_passed_through(matches_df, "passages")
    assert values(
        matches_df.filter("n_hit > 0"), "doc_id", "n_words", "n_hit", "item_ids"
    ) == [
        (4, 60, 60, [None]),
        (4, 60, 60, [None]),
        (2**63 - 1, 100_000, 12, [1]),
    ]
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    corpus.assert_passed_through(clean_df)
    assert values(clean_df, "doc_id") == [None, None, -(2**63), 1, 2, 3, 5, 5]


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(documents(spark, ["a b", None]), benchmark(spark, [])).count()
        == 2
    )
    assert find_benchmark_passages(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
