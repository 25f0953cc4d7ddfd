"""Tests for SimHash fingerprints and groups, checked against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from billwright.errors import ConfigurationError
from billwright.llm import simhash
from tests.building import make_df, values
from tests.llm import corpus
from tests.llm.corpus import documents, prose
from tests.llm.graphs import groups_of, partition


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        2**b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def near_duplicate_groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return groups_of(fingerprints, edges)


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_components_match_brute_force(spark, distance):
    rng = Random(distance)
    fingerprints = [0, 1, 3, 2**63, 2**64 - 1]
    for _ in range(200):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints += [
            original := rng.getrandbits(64),
            original ^ sum(2**bit for bit in flipped_bits),
        ]
    df = make_df(
        spark,
        "fingerprint BIGINT",
        [(to_signed_int64(value),) for value in fingerprints],
    )
    actual = values(simhash.label_fingerprints(df, distance))
    assert partition(
        (f % 2**64, label) for f, label in actual
    ) == near_duplicate_groups(fingerprints, distance)


def test_document_groups_match_brute_force(spark, either_join):
    words = prose("original", 400).split()
    edited_texts = [
        " ".join([*words[:n], "edit", *words[n + 1 :]]) for n in range(0, 400, 10)
    ]
    texts = [
        *map(prose, range(20)),
        *edited_texts,
        *["Two Words"] * 30,
        "two\x0bwords",
        "É",
        "é",
        None,
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = near_duplicate_groups(fingerprints, 2)
    component_ids = {
        f: min(map(fingerprints.index, group)) for group in groups for f in group
    }
    assert len(set(component_ids.values())) < len(component_ids)
    assert values(simhash.find_near_duplicate_groups(documents(spark, texts))) == [
        (doc_id, to_signed_int64(f), component_ids[f])
        for doc_id, f in enumerate(fingerprints)
    ]


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    rows = corpus.make_edge_case_rows()
    docs = corpus.with_clashing_columns(documents(spark, rows))
    groups_df = simhash.find_near_duplicate_groups(docs)
    assert values(groups_df, "fingerprint") == sorted(
        to_signed_int64(reference_fingerprint(r[1])) for r in rows
    )
    small_ids_df = groups_df.filter("doc_id IS NULL OR doc_id BETWEEN 0 AND 9")
    assert values(small_ids_df, "doc_id", "component_id") == [
        *[(None, None), (None, 1), (1, 1), (2, 1), (3, 1)],
        *[(4, 4), (4, 4), (5, 5), (5, 5)],
    ]
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    corpus.assert_passed_through(deduped_df)
    assert values(deduped_df, "doc_id") == [None, -(2**63), 1, 4, 5, 5, 2**63 - 1]


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ConfigurationError):
        simhash.find_near_duplicate_groups(documents(spark, []), max_distance=4)
