"""Tests for line deduplication, checked against brute-force pairwise edit distance."""

from random import Random

import pytest

from billwright.errors import ConfigurationError
from billwright.llm import line_dedup
from billwright.llm.edit_distance import banded_distance, bigram_sketch
from billwright.llm.line_dedup import dedupe_lines
from tests.building import make_df, physical_plan, values
from tests.llm import corpus
from tests.llm.corpus import documents, prose

ALPHABET = "ab é📱"


def apply_random_edits(rng, line, edits):
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *ALPHABET]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def within(a, b, edits):
    if edits < 0 or abs(len(a) - len(b)) > edits:
        return False
    prefix_len = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if prefix_len is None:
        return True
    offsets = [(1, 1), (1, 0), (0, 1)]
    return any(
        within(a[prefix_len + i :], b[prefix_len + j :], edits - 1) for i, j in offsets
    )


def brute_force_dedup(texts, max_edits, full_length):
    seen, deduped_texts = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            lengths = [min(len(line), len(other), full_length) for other in seen]
            thresholds = [max_edits * length // full_length for length in lengths]
            if not line.strip() or not any(
                map(within, [line] * len(seen), seen, thresholds)
            ):
                retained_lines.append(line)
            if line.strip():
                seen.append(line)
        deduped_texts.append("\n".join(retained_lines))
    return list(enumerate(deduped_texts))


@pytest.mark.parametrize("max_edits", [1, 2, 4])
def test_bit_parallel_distance_is_exact_within_band(spark, max_edits):
    rng = Random(max_edits)
    lines = [
        "".join(rng.choices(ALPHABET, k=length)) for length in [0, 1, 2, 5, 9, 90] * 250
    ]
    rows = [
        (line, apply_random_edits(rng, line, rng.randint(0, 2 * max_edits + 2)))
        for line in lines
    ]
    distances = values(
        make_df(spark, "a STRING, b STRING", rows),
        "levenshtein(a, b)",
        f"{banded_distance('a', 'b', max_edits)} AS banded",
        f"bit_count({bigram_sketch('a')} ^ {bigram_sketch('b')}) AS flipped",
    )
    assert all(
        min(exact, max_edits + 1) == min(banded, max_edits + 1)
        for exact, banded, _ in distances
    )
    assert all(hamming <= 4 * exact for exact, _, hamming in distances)


@pytest.mark.parametrize(
    ("max_edits", "bucket_lines"), [(1, 2000), (2, 2000), (3, 2000), (2, 4)]
)
def test_dedup_matches_brute_force(spark, max_edits, bucket_lines):
    rng = Random(max_edits)
    originals = [
        "".join(rng.choices(ALPHABET, k=rng.randint(3, 24))) for _ in range(25)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(400)
    ]
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, 400, 5)]
    deduped_df = dedupe_lines(
        documents(spark, texts),
        max_edits=max_edits,
        full_length=8,
        bucket_lines=bucket_lines,
    )
    assert values(deduped_df, "doc_id", "text") == brute_force_dedup(
        texts, max_edits, 8
    )
    assert "Python" not in physical_plan(deduped_df)


def test_edit_threshold_scales_with_length_for_short_lines(spark):
    # The lines and their corrupted copies are synthetic test data.
    duplicate_pairs = [
        ("Read the manual.", "Read | the manual."),
        ("Café | opens early.", "Café opens early."),
        ("Share this article!", "Share this article!!"),
        ("Subtotal", "Subtota1"),
    ]
    distinct_pairs = [("Closed Monday 1", "Closed Sunday 1"), ("Price 5", "Price 6")]
    deduped_df = dedupe_lines(
        documents(spark, map("\n".join, duplicate_pairs + distinct_pairs))
    )
    expected = [first for first, _ in duplicate_pairs] + [
        "\n".join(pair) for pair in distinct_pairs
    ]
    assert values(deduped_df, "doc_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize(
    "options", [{}, {"bucket_lines": 4}], ids=["defaults", "refined"]
)
def test_default_threshold_matches_brute_force(spark, options):
    rng = Random(0)
    originals = ["".join(rng.choices(ALPHABET, k=length)) for length in range(1, 25)]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(500)
    ]
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, 500, 5)]
    deduped_df = dedupe_lines(documents(spark, texts), **options)
    assert values(deduped_df, "doc_id", "text") == brute_force_dedup(texts, 2, 16)


def test_fixed_threshold_matches_brute_force_on_short_lines(spark):
    rng = Random(5)
    letters = [chr(0x4E00 + n) for n in range(300)]
    originals = ["".join(rng.choices(letters, k=1 + n % 9)) for n in range(150)]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(400)
    ]
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, 400, 5)]
    deduped_df = dedupe_lines(documents(spark, texts), full_length=1)
    assert (
        values(deduped_df, "doc_id", "text")
        == brute_force_dedup(texts, 2, 1)
        != brute_force_dedup(texts, 2, 4)
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = line_dedup._verify

    def verify_spy(entries, max_edits):
        pair_counts.extend(
            size**2 for size in values(entries.groupBy("key").count(), "count")
        )
        return original_verify(entries, max_edits)

    monkeypatch.setattr(line_dedup, "_verify", verify_spy)
    codes = [f"{Random(n).getrandbits(40):010x}" for n in range(1000)]
    texts = [
        f"Your order {code} has been sent out" for code in [*codes, codes[7][1:] + "x"]
    ]
    deduped_df = dedupe_lines(documents(spark, texts), bucket_lines=50)
    assert values(deduped_df.filter("n_removed > 0"), "doc_id") == [1000]
    assert sum(pair_counts) < len(texts) ** 2 / 10


def test_handles_edge_case_rows(spark, no_broadcast):
    long_line = prose("long", 100_000)
    rows = [
        *corpus.make_edge_case_rows(),
        (6, f"{prose('no id')}\n\nYes.\nNo.\nYes.\n"),
        (7, long_line[1:]),
    ]
    deduped_df = dedupe_lines(corpus.with_clashing_columns(documents(spark, rows)))
    corpus.assert_passed_through(deduped_df)
    assert values(
        deduped_df.filter("n_removed > 0"), "doc_id", "text", "n_lines", "n_removed"
    ) == [
        (6, "\nYes.\nNo.\n", 4, 2),
        (2**63 - 1, "", 1, 1),
    ]
    unchanged_df = documents(
        spark, [row for row in rows if row[0] not in (6, 2**63 - 1)]
    )
    assert values(deduped_df.filter("n_removed = 0"), *unchanged_df.columns) == values(
        unchanged_df
    )
    assert values(deduped_df.filter("doc_id IN (1, 2, 3)"), "n_lines") == [0, 0, 0]


def test_handles_empty_input_and_rejects_zero_max_edits(spark):
    assert dedupe_lines(documents(spark, [])).isEmpty()
    with pytest.raises(ConfigurationError):
        dedupe_lines(documents(spark, []), max_edits=0)
