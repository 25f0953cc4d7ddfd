"""Tests for the Merkle manifest, checked against a reference that builds trees level by level."""

import zlib
from hashlib import sha256

import pytest

from billwright.llm import manifest, queries
from billwright.sources.scratch import materialize
from tests.building import physical_plan, values
from tests.llm.corpus import (
    CLASHING_NAMES,
    assert_passed_through,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    fields = (None if value is None else str(value) for value in row)
    return digest(
        *(
            "-" if field is None else f"{len(field.encode())}:{field}"
            for field in fields
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and the witness (inclusion proof) for each input node."""
    witnesses, width = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, witness in enumerate(witnesses):
            group_index, offset = divmod(leaf_index // width, arity)
            left = groups[group_index][:offset]
            right = groups[group_index][offset + 1 :]
            witness.append({"left": "".join(left), "right": "".join(right)})
        nodes, width = [digest(*group) for group in groups], width * arity
    return nodes[0], witnesses


def reference_manifest(docs, arity):
    """Yield ``(row, (leaf, position, witness, subroot, root))`` for each row."""
    rows = values(docs, *manifest.LEAF_COLUMNS)
    rows.sort(key=lambda row: (row[0] is None, row[0], plain_leaf(row)))
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    rows_by_source = [[row for row in rows if row[1] == source] for source in sources]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, source_rows)), arity)
        for source_rows in rows_by_source
    ]
    root, subroot_witnesses = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    for source_rows, (subroot, leaf_witnesses), subroot_witness in zip(
        rows_by_source, trees, subroot_witnesses
    ):
        for position, (row, leaf_witness) in enumerate(
            zip(source_rows, leaf_witnesses)
        ):
            yield row, (
                plain_leaf(row),
                position,
                leaf_witness + subroot_witness,
                subroot,
                root,
            )


def assert_matches_reference(docs, arity=3, **options):
    manifest_df = materialize(manifest.build_manifest(docs, arity=arity, **options))
    actual = (
        manifest_df.select("leaf", "position", "witness", "subroot", "root")
        .toArrow()
        .to_pylist()
    )
    expected = [entry for _, entry in reference_manifest(docs, arity)]
    assert sorted(tuple(entry.values()) for entry in actual) == sorted(expected)
    assert set(values(manifest_df, f"{manifest.folded_root('leaf')} = root")) == {True}
    return manifest_df


@pytest.mark.parametrize(("arity", "block_levels"), [(3, 7), (3, 1), (3, 2), (2, 3)])
def test_manifest_matches_reference_across_source_sizes(spark, arity, block_levels):
    sizes = [1, 2, 3, 4, 8, 9, 10, 26, 27, 28, 82]
    sources = [None, "", "Z", "a", "é", "～", "📱", "web", "web ", "+", "-"]
    rows = [
        (n * 37 % 101, f"text {n}", s)
        for s, size in zip(sources, sizes)
        for n in range(size)
    ]
    assert_matches_reference(documents(spark, rows), arity, block_levels=block_levels)


def test_handles_edge_case_rows_and_column_name_collisions(spark, no_broadcast):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    manifest_df = assert_matches_reference(docs, keep=CLASHING_NAMES)
    assert_passed_through(manifest_df, "position")


def test_single_leaf_is_root_and_empty_input_has_no_entries(spark):
    manifest_df = assert_matches_reference(documents(spark, ["alone"]))
    assert values(manifest_df, "leaf = root", "size(witness)") == [(True, 0)]
    assert values(manifest.build_manifest(documents(spark, []))) == []


def test_modified_documents_and_forged_entries_fail_verification(spark):
    def verify_texts(texts, manifest_df):
        result_df = manifest.verify_documents(
            documents(spark, texts), manifest_df, root
        )
        return [verified for _, verified in values(result_df, "doc_id", "verified")]

    texts = ["one", "two", "", None]
    modified_texts = ["one", "tw0", None, None, "added"]
    genuine_df, forged_df = (
        manifest.build_manifest(documents(spark, t)) for t in (texts, modified_texts)
    )
    assert "text#" not in physical_plan(genuine_df)
    root = genuine_df.first().root
    assert verify_texts(texts, genuine_df) == [True] * 4
    assert verify_texts(modified_texts, genuine_df) == [True, False, False, True, False]
    assert verify_texts(modified_texts, forged_df) == [False] * 5


def test_manifest_proofs_match_reference_on_sample_corpus(spark, data_dir):
    expected = []
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (*fields, text), (leaf, _, witness, subroot, root) in reference_manifest(
        docs, 3
    ):
        should_tamper = text and zlib.crc32(b"%d" % fields[0]) % 2 == 0
        node = plain_leaf([*fields, text.replace("\n", "") if should_tamper else text])
        for step in witness:
            node = digest(step["left"], node, step["right"])
        proof = digest(*(step["left"] + step["right"] for step in witness))
        expected.append((fields[0], leaf, subroot, root, proof, node, node == root))
    assert {entry[-1] for entry in expected} == {True, False}
    assert values(queries.manifest_proofs(spark, data_dir)) == sorted(expected)
