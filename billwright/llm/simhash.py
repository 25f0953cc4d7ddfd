"""Near-duplicate document detection using SimHash fingerprints and an anchor-point join.

Fingerprints follow Charikar (2002); the join follows Afrati et al., "Fuzzy Joins Using MapReduce"
(2012). Anchors are the 64-bit words whose set bit positions XOR to zero. They form the Hamming code
of length 63 with one free bit, so every fingerprint is at most one bit flip from an anchor, its
*home anchor* (``home``). Two similar fingerprints are joined on the home anchor of one of them.
"""

from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.errors import ConfigurationError
from billwright.functions.columns import aliased_columns
from billwright.llm.batches import map_texts
from billwright.llm.components import connected_components
from billwright.llm.frames import DOCUMENT_KEY, checkpoint, pack_rows, unpack_rows
from billwright.llm.places import keep_marked_rows, store_with_row_ids
from billwright.operators.joins import lookup_join, get_shuffle_partitions
from billwright.sources.schemas import create_literal_df

_FINGERPRINT_BITS = 64
_SEED = 42
# Each extra bit of distance increases fingerprint replication by a factor of about 15.
_MAX_SUPPORTED_DISTANCE = 3


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, with only ``doc_id``, ``fingerprint`` (64 bits stored as a
    bigint) and ``component_id``, the smallest id in the group.

    Null or blank text has fingerprint 0 and is matched normally. Documents with null ids are also
    grouped; ``component_id`` is null if every id in the group is null. Duplicate rows are
    preserved. Empty input returns an empty result.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    min_doc_ids = checkpoint(
        clustered.groupBy("component")
        .agg(*aliased_columns(smallest="min(doc.doc_id)", members="count(*)"))
        .filter("members > 1")
        .drop("members")
    )
    return lookup_join(clustered, min_doc_ids, ["component"], "left").selectExpr(
        "doc.doc_id", "fingerprint", "coalesce(smallest, doc.doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all its columns.

    Keeps the row with the smallest id, with nulls sorted last. Ties are broken by a hash of the
    row's content. Only fingerprints and ids are shuffled, never the text.
    """
    stored = store_with_row_ids(pack_rows(docs))
    sort_key = """struct(
        row.doc_id IS NULL AS unnamed, row.doc_id AS id, xxhash64(STRING(row)) AS content, place
    )"""
    candidates = stored.selectExpr(f"{sort_key} AS doc_id", "row.text AS text")
    retained_row_ids = (
        _cluster_documents(candidates, shingle_words, max_distance)
        .groupBy("component")
        .agg(*aliased_columns(place="min(doc.doc_id).place"))
    )
    return unpack_rows(keep_marked_rows(stored, retained_row_ids))


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of the ``text`` column as a bigint.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles. Text shorter than a shingle is treated as a single shingle.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "BIGINT"
    )


def label_fingerprints(df: DataFrame, max_distance: int) -> DataFrame:
    """Add a connected ``component`` label, linking ``fingerprint`` values within ``max_distance``.

    Fingerprints are deduplicated first, so at most 64 share a home anchor, regardless of skew. These
    are all within two bits of each other, so home anchors serve as the graph's nodes. A probe that
    matches any fingerprint at another anchor adds an edge, so document pairs are never enumerated.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ConfigurationError(
            f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}"
        )
    # Below distance 2, sharing an anchor does not imply a match, so each fingerprint is its own anchor.
    radius = min(1, max_distance // 2)
    distinct = _with_anchor(df.select("fingerprint").distinct(), radius)
    # Repartition explicitly so this small input is not coalesced into a few tasks before the explode.
    anchored = distinct.repartition(get_shuffle_partitions(df), "home")

    flip_masks = _build_anchor_flip_masks(df.sparkSession, radius, max_distance)
    anchor_members = anchored.selectExpr(
        "home AS anchor", "fingerprint ^ home AS resident_flips"
    )
    # A pair would match at both of its home anchors, so only probe the higher one.
    probes = (
        anchored.join(F.broadcast(flip_masks), "parity")
        .selectExpr("fingerprint", "home", "explode(ways) AS flips")
        .filter("(fingerprint ^ flips) > home")
        .selectExpr("fingerprint ^ flips AS visited", "flips")
    )
    join_condition = F.expr(
        f"visited = anchor AND bit_count(flips ^ resident_flips) <= {max_distance:d}"
    )
    matches = probes.join(
        anchor_members.hint("shuffle_hash"), join_condition, "left_semi"
    )
    edges = _with_anchor(
        matches.selectExpr("visited", "visited ^ flips AS fingerprint"), radius
    )

    labels = connected_components(edges.select("home", "visited")).toDF("home", "label")
    return lookup_join(_with_anchor(df, radius), labels, ["home"], "left").select(
        *df.columns, *aliased_columns(component="coalesce(label, home)")
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ConfigurationError("a shingle needs at least one word")
    fingerprints = docs.select(
        *aliased_columns(doc=DOCUMENT_KEY),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    return label_fingerprints(checkpoint(fingerprints), max_distance)


def _with_anchor(df: DataFrame, radius: int) -> DataFrame:
    """Add ``parity``, the XOR of a fingerprint's set bit positions, and ``home``, its home anchor."""
    parity_checks = []
    for bit in range((_FINGERPRINT_BITS - 1).bit_length()):
        mask = sum(
            _bit_mask(position)
            for position in range(_FINGERPRINT_BITS)
            if position >> bit & 1
        )
        parity_checks.append(f"shiftleft(bit_count(fingerprint & {mask}L) & 1, {bit})")
    return df.withColumn(
        "parity", F.expr(" | ".join(parity_checks) if radius else "0")
    ).withColumn(
        "home",
        F.expr("IF(parity = 0, fingerprint, fingerprint ^ shiftleft(1L, parity))"),
    )


def _build_anchor_flip_masks(
    spark: SparkSession, radius: int, max_distance: int
) -> DataFrame:
    """For each parity, list the XOR masks of up to ``radius + max_distance`` bits giving an anchor."""
    masks_by_parity: dict[int, list[int]] = {}
    for num_flips in range(radius + max_distance + 1):
        for positions in combinations(range(_FINGERPRINT_BITS), num_flips):
            parity = reduce(xor, positions, 0) if radius else 0
            masks_by_parity.setdefault(parity, []).append(
                sum(map(_bit_mask, positions))
            )
    return create_literal_df(
        spark, masks_by_parity.items(), "parity INT, ways ARRAY<BIGINT>"
    )


def _bit_mask(position: int) -> int:
    """Return the signed 64-bit mask for a bit position."""
    return -(2**position) if position == _FINGERPRINT_BITS - 1 else 2**position


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = np.zeros((len(texts), _FINGERPRINT_BITS // 8), np.uint8)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        if words := text.lower().split():
            shifted = (words[start:] for start in range(min(shingle_words, len(words))))
            shingles = map(b" ".join, zip(*shifted))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
            )
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _FINGERPRINT_BITS)
            fingerprints[row] = np.packbits(
                bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
            )
    return pa.array(fingerprints.view(np.int64).ravel())
