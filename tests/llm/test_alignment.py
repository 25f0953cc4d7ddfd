"""Test token alignment against a reference that enumerates every link in each full text."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from billwright.llm import alignment, queries
from billwright.llm.perfect_hash import PerfectHash
from billwright.llm.token_groups import Alignment
from tests.building import values
from tests.llm.corpus import (
    assert_passed_through,
    make_edge_case_texts,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)

RESULT_COLUMNS = (*alignment.ALIGNMENT_METRICS, "groups")
EMPTY_RESULT = (0, 0, 0, 0, 0, 0, "")


@pytest.fixture(scope="module")
def tokenizers():
    names = (queries.BYTE_LEVEL_TOKENIZER, queries.PIECE_TOKENIZER)
    return alignment.TokenizerPair(*map(queries.tokenizer_file, names))


@pytest.fixture(scope="module")
def plain_groups(tokenizers):
    """Provide a reference function that splits a text into aligned ``(a_ids, b_ids)`` groups."""
    tokenizer_a = Tokenizer.from_file(tokenizers.byte_level_file)
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(model_file=tokenizers.sentence_piece_file)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in enumerate(map(tokenizer_b.id_to_piece, range(len(tokenizer_b))))
    ]

    def align_tokens(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(b_bytes[i] for i in b_ids) != f" {text}".encode():
            return []
        a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        a_ends = dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))
        b_ends = dict(zip(accumulate(len(b_bytes[i]) for i in b_ids), b_ids))
        groups = [([], [])]
        for end in sorted(a_ends.keys() | b_ends.keys()):
            for token_ids, ends in zip(groups[-1], (a_ends, b_ends)):
                token_ids += [ends[end]] if end in ends else []
            if end in a_ends and end in b_ends:
                groups.append(([], []))
        return groups[:-1]

    return align_tokens


def links(groups):
    return [link for group in groups for link in product(*group)]


def reference_counts(corpus):
    return Counter(pair for groups in corpus for pair in set(links(groups)))


def reference_results(corpus, counts):
    max_counts = defaultdict(lambda: 1)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for groups in corpus:
        yield (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links(groups)),
            sum(counts[link] == max_counts[link[0]] for link in links(groups)),
            sum(counts[link] for link in links(groups)),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys, unknown_keys = np.random.default_rng(size).integers(
        -(2**63), 2**63, (2, size + 50)
    )
    perfect_hash = PerfectHash.build(np.tile(keys[:size], 2))
    assert sorted(perfect_hash.slots(keys[:size])) == list(range(size))
    assert (perfect_hash.slots(unknown_keys) == -1).all()
    assert 64 * len(perfect_hash.bits) <= 4 * size + 256


@pytest.mark.parametrize("lot_bytes", [2**20, 3000])
def test_edge_case_texts_match_reference(spark, tokenizers, plain_groups, lot_bytes):
    texts = [
        *(row[1] for row in make_edge_case_rows()),
        *make_edge_case_texts(300),
        "a▁b c",
        " ",
        "x" + "=" * 500,
    ]
    docs = with_clashing_columns(documents(spark, texts)).selectExpr(
        "*", "'' AS n_best"
    )
    counts = alignment.count_links(
        docs.repartition(20), tokenizers, shard_pairs=100, lot_bytes=lot_bytes
    )
    corpus = list(map(plain_groups, texts))
    expected = reference_counts(corpus)
    assert values(counts.rows()) == sorted(
        (*pair, count) for pair, count in expected.items()
    )

    aligned_df = alignment.align_documents(
        docs, tokenizers, counts, lot_bytes=5 * lot_bytes
    )
    assert values(aligned_df, "doc_id", *RESULT_COLUMNS) == [
        (doc_id, *result)
        for doc_id, result in enumerate(reference_results(corpus, expected))
    ]
    assert_passed_through(aligned_df, *RESULT_COLUMNS)


@pytest.mark.parametrize("counted", [[], ["the first text"]])
def test_unseen_pairs_have_zero_count(spark, tokenizers, plain_groups, counted):
    counts = alignment.count_links(documents(spark, counted), tokenizers)
    aligned_df = alignment.align_documents(
        documents(spark, ["the other one"]), tokenizers, counts
    )
    expected_counts = reference_counts(map(plain_groups, counted))
    assert values(aligned_df, *RESULT_COLUMNS) == list(
        reference_results([plain_groups("the other one")], expected_counts)
    )
    assert (
        values(alignment.align_documents(documents(spark, []), tokenizers, counts))
        == []
    )
    # Synthetic byte sequence that is not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert values(
        alignment.align_documents(invalid_utf8_df, tokenizers, counts), *RESULT_COLUMNS
    ) == [EMPTY_RESULT]


def test_tokens_without_shared_boundaries_are_counted_without_enumerating_pairs():
    class StubTokenizer:
        token_bytes = pa.array([b"a", b"aa"])

        def __init__(self, ids):
            self.encode = lambda _: pa.array([ids], pa.list_(pa.int32()))

    even = StubTokenizer([1] * 100_000)
    odd = StubTokenizer([0, *[1] * 99_999, 0])
    pairs, counts, _ = Alignment(pa.array([b"a" * 200_000]), (even, odd)).links
    assert (pairs.tolist(), counts.sum()) == ([1 << 32, 1 << 32 | 1], 100_000 * 100_001)


def test_sample_corpus_matches_reference(spark, data_dir, plain_groups):
    docs = values(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    corpus = [plain_groups(text) for _, text in docs]
    expected = reference_results(corpus, reference_counts(corpus))
    assert values(queries.token_alignment(spark, data_dir)) == [
        (doc_id, *metrics, groups and sha256(groups.encode()).hexdigest())
        for (doc_id, _), (*metrics, groups) in zip(docs, expected)
    ]
