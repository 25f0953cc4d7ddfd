"""Tests for packed token files against a reference Simple-8b encoder and full-text tokenization."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from billwright.errors import MissingInputError
from billwright.llm import queries, simple8b, token_files
from billwright.llm.tokenizing import JsonTokenizer, WordCache
from tests.building import make_df, values
from tests.llm.corpus import (
    make_edge_case_texts,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

SEQUENCES_SCHEMA = "doc_id BIGINT, ids ARRAY<BIGINT>"
RUNS_STRATEGY = st.lists(
    st.tuples(
        st.integers(0, 63), st.sampled_from([-1, 0, -(2**63)]), st.integers(1, 300)
    ),
    max_size=12,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.BYTE_LEVEL_TOKENIZER)


def reference_simple8b_words(numbers):
    """Encode integers with greedy Simple-8b, one word at a time."""
    words, escape_count = [], 0
    for start in range(0, len(numbers), simple8b.BLOCK_VALUES):
        block = numbers[start : start + simple8b.BLOCK_VALUES]
        while block:
            for selector in range(1, 16):
                count, width = simple8b.COUNTS[selector], simple8b.WIDTHS[selector]
                if len(block) >= count and all(
                    0 <= n < 2**width for n in block[:count]
                ):
                    payload = sum(
                        n << slot * width for slot, n in enumerate(block[:count])
                    )
                    break
            else:
                selector, count, payload, escape_count = (
                    0,
                    1,
                    escape_count,
                    escape_count + 1,
                )
            words.append(selector << 60 | payload)
            block = block[count:]
    return words


def stream(rows):
    """Convert ordered ``(doc_id, ids)`` pairs to ``(start, doc_id, length, ids)`` tuples."""
    starts = accumulate((len(ids) for _, ids in rows), initial=0)
    return [
        (start, doc_id, len(ids), ids) for start, (doc_id, ids) in zip(starts, rows)
    ]


def read(spark, folder, *token_range):
    return values(
        token_files.read_tokens(spark, folder, *token_range),
        "start",
        "* EXCEPT (start)",
    )


@settings(deadline=None)
@given(RUNS_STRATEGY, st.data())
def test_encoding_matches_reference_and_any_range_round_trips(runs, data):
    numbers = [
        min(2**bits + delta, 2**63 - 1)
        for bits, delta, run_length in runs
        for _ in range(run_length)
    ]
    packed = simple8b.encode(np.array(numbers, np.int64))
    assert packed.words.tolist() == reference_simple8b_words(numbers)
    start, stop = sorted(data.draw(st.integers(0, len(numbers))) for _ in range(2))
    assert simple8b.decode(packed, 0, len(numbers)).tolist() == numbers
    assert simple8b.decode(packed, start, stop).tolist() == numbers[start:stop]


def test_blocks_decode_independently():
    numbers = np.random.default_rng(0).zipf(1.3, 4000) % 50_000
    packed = simple8b.encode(numbers)
    assert packed.words.tolist() == reference_simple8b_words(numbers.tolist())
    packed.words[: packed.block_offsets[2]] = packed.words[
        packed.block_offsets[3] :
    ] = 0
    assert (simple8b.decode(packed, 2050, 3072) == numbers[2050:3072]).all()


@pytest.mark.parametrize("plain_specials", [False, True])
@pytest.mark.parametrize(
    "change", [{}, {"normalizer": {"type": "Prepend", "prepend": "x"}}]
)
def test_word_cache_matches_full_text_tokenization(
    tokenizer_file, plain_specials, change
):
    tokenizer_json = json.dumps(
        json.loads(Path(tokenizer_file).read_bytes()) | change
    ).encode()
    reference_tokenizer = Tokenizer.from_buffer(tokenizer_json)
    reference_tokenizer.encode_special_tokens = plain_specials
    tokenizer = JsonTokenizer(tokenizer_json, plain_specials)
    assert tokenizer.by_words == (not change)
    cache = WordCache(tokenizer.encode, tokenizer.by_words, limit=60_000)
    for seed in range(10):
        texts = ["", *make_edge_case_texts(300, seed), ""]
        results, indices, offsets = cache.apply(pa.array(["left out", *texts])[1:])
        for text, start, end in zip(texts, offsets, offsets[1:]):
            ids = results.take(indices[start:end]).flatten().to_pylist()
            assert (
                ids == reference_tokenizer.encode(text, add_special_tokens=False).ids
            ), repr(text)


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path, tokenizer_file):
    rows = [
        *make_edge_case_rows(),
        *enumerate(make_edge_case_texts(200), start=10),
        (6, prose(6, 500_000)),
    ]
    docs = with_clashing_columns(documents(spark, rows)).selectExpr("*", "0 AS digest")
    token_files.write_texts(
        docs.repartition(3), str(tmp_path), tokenizer_file, end_id=50_256
    )
    actual = read(spark, str(tmp_path))
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)

    written = [(doc_id, ids) for _, doc_id, _, ids in actual]
    expected = [
        (doc_id, [*reference_tokenizer.encode(text or "").ids, 50_256])
        for doc_id, text, *_ in rows
    ]
    assert sorted(written, key=repr) == sorted(expected, key=repr)
    assert [doc_id for doc_id, _ in written] == values(docs, "doc_id")
    assert actual == stream(written)


def test_stores_arbitrary_integers_and_supports_range_reads(spark, tmp_path):
    folder = str(tmp_path)
    rows = [(n, [-100, n, 2**63 - 1, *[0] * (7 * n)]) for n in range(60)]
    token_files.write_ids(
        make_df(spark, SEQUENCES_SCHEMA, [(61, [None, 5]), (60, None), *rows]), folder
    )
    expected = stream([*rows, (60, []), (61, [5])])
    assert read(spark, folder) == expected
    assert read(spark, folder, expected[40][0], expected[43][0]) == expected[40:43]
    assert read(spark, folder, 10**9) == []
    with pytest.raises(PythonException, match="does not fit"):
        token_files.read_tokens(spark, folder, dtype="<u2").collect()


def test_skewed_duplicate_rows_are_split_across_partitions(spark, tmp_path):
    skewed_df = spark.range(3000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id"
    )
    token_files.write_ids(skewed_df.selectExpr("*", "array(1) AS ids"), str(tmp_path))
    starts = [start for start, *_ in read(spark, str(tmp_path))]
    assert starts == list(range(3000))
    assert (
        sum(
            offset < 1000
            for offset in pq.read_table(tmp_path / "parts")["first"].to_pylist()
        )
        > 1
    )


def test_handles_missing_files_empty_input_and_existing_output(
    spark, tmp_path, tokenizer_file
):
    folder = str(tmp_path)
    empty_df = documents(spark, [])
    with pytest.raises(MissingInputError):
        token_files.read_tokens(spark, folder)
    token_files.write_texts(empty_df, folder, tokenizer_file, 0)
    assert read(spark, folder) == []
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_texts(empty_df, folder, tokenizer_file, 0)


def test_packed_tokens_match_full_text_tokenization_on_sample_corpus(
    spark, data_dir, tokenizer_file
):
    docs = values(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for _, text in docs]
    )
    expected = stream(
        [(doc_id, [*e.ids, 0]) for (doc_id, _), e in zip(docs, encodings)]
    )
    assert values(queries.packed_tokens(spark, data_dir)) == [
        (doc_id, start, length, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for start, doc_id, length, ids in expected
    ]
