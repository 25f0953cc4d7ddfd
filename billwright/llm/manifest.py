"""Merkle manifest with a root digest for the corpus and an inclusion proof for each document.

All digests are SHA-256 in lower-case hex, and each node is the hash of its children's concatenated
digests. Each source's documents form a tree, and the roots of those trees form the top tree.

A tree is split into aligned blocks, each a whole subtree that one task builds leaf by leaf. The
block roots are combined in the same way, one tier at a time. A top-down pass then appends the
witness (inclusion proof) of each block's root to those of its leaves. This shuffles only digests,
never the much larger document witnesses, and distributes a source of any size across tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from billwright.errors import ConfigurationError
from billwright.functions.columns import aliased_columns, quoted
from billwright.llm.frames import checkpoint, with_global_rank, unpack_rows
from billwright.llm.witnesses import MerkleTreeBuilder
from billwright.operators.joins import lookup_join

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# ``position`` is a node's index among the ``size`` nodes in the same ``tree`` and tier.
_NODE_SCHEMA = "tree BIGINT, position BIGINT, size BIGINT, digest STRING"
_WITNESS_TYPE = "ARRAY<STRUCT<left: STRING, right: STRING>>"


class _TreeShape(NamedTuple):
    arity: int
    block_levels: int

    @property
    def block_nodes(self) -> int:
        return self.arity**self.block_levels

    def append_block(self, nodes: pa.Table) -> tuple[MerkleTreeBuilder, str]:
        """Append a block's nodes to a new builder, and return the builder and the block's root."""
        builder = MerkleTreeBuilder(self.arity)
        size = nodes["size"][0].as_py()
        for digest in nodes["digest"].to_pylist():
            builder.append(digest)
        height = sum(self.arity**level < size for level in range(self.block_levels))
        return builder, builder.finish(height)


def build_manifest(
    docs: DataFrame, *, arity: int = 3, block_levels: int = 7, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one manifest entry per document, with ``doc_id``, ``source``, the ``keep`` columns and:

    * ``leaf``, the :func:`leaf_digest` of the row, and its ``position`` within the source;
    * ``witness``, the ``left`` and ``right`` siblings at each level from the leaf to the root;
    * ``subroot``, the root of its source, and ``root``, the root of the corpus.

    Within a source, leaves are sorted by ascending ``doc_id``, with nulls last and ties broken by
    digest. Each group of ``arity`` consecutive nodes, including a partial last group, is hashed
    into a parent until one node remains. A single leaf is its own subroot. Subroots are sorted by
    source in byte order, with nulls first. A task processes ``arity ** block_levels`` nodes at a
    time; this block size does not affect the result.

    Any column may be null, and null hashes differently from an empty string. Text is hashed in
    full. Duplicate rows each get their own leaf. Columns outside ``LEAF_COLUMNS`` are not hashed,
    and an output column replaces a ``keep`` column of the same name. Empty input returns an empty
    manifest.
    """
    if arity < 2 or block_levels < 1:
        raise ConfigurationError(
            "arity must be at least 2, and block_levels at least 1"
        )
    shape = _TreeShape(arity, block_levels)
    passthrough_cols = ", ".join(
        map(quoted, dict.fromkeys(["doc_id", "source", *keep]))
    )
    metadata_cols = aliased_columns(
        row=f"struct({passthrough_cols})", origin="coalesce('+' || source, '')"
    )
    leaves = docs.select(
        "doc_id", *metadata_cols, *aliased_columns(digest=leaf_digest())
    )
    ranked_leaves = with_global_rank(checkpoint(leaves), "origin", "doc_id", "digest")
    # Use the rank of a source's first leaf as its tree id, so the ids also order the sources.
    trees = checkpoint(
        ranked_leaves.groupBy("origin").agg(
            *aliased_columns(tree="min(rank)", size="count(*)")
        )
    )
    num_sources, max_tree_size = trees.selectExpr(
        "count(*)", "coalesce(max(size), 0)"
    ).first()
    nodes = lookup_join(ranked_leaves, trees, ["origin"]).selectExpr(
        "tree", "rank - tree AS position", "size", "digest", "row"
    )
    *source_tiers, subroots = _build_tiers(nodes, max_tree_size, shape)
    top_leaves = with_global_rank(subroots, "tree").selectExpr(
        "0L AS tree",
        "rank AS position",
        f"{num_sources}L AS size",
        "digest",
        "tree AS source_tree",
    )
    *top_tiers, root = _build_tiers(top_leaves, num_sources, shape)

    parent_tier = root.selectExpr(
        "*", f"CAST(array() AS {_WITNESS_TYPE}) AS witness", "digest AS root"
    )
    parent_tier = _propagate_witnesses(
        top_tiers, parent_tier, ["root"], shape
    ).selectExpr(
        "source_tree AS tree", "0L AS position", "witness", "digest AS subroot", "root"
    )
    entries = _propagate_witnesses(
        source_tiers, parent_tier, ["subroot", "root"], shape
    )
    output_cols = ("leaf", "position", "witness", "subroot", "root")
    return unpack_rows(entries.withColumnRenamed("digest", "leaf"), *output_cols)


def verify_documents(docs: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Check each row's inclusion in the corpus, returning ``doc_id``, ``leaf`` and ``verified``.

    Only ``root`` is trusted: a row is verified if its leaf and a witness from the manifest
    reproduce that root. Modified documents and forged entries therefore fail. Duplicate rows are
    each verified, and no row passes against an empty manifest.
    """
    recomputed = manifest.select("leaf", *aliased_columns(reached=folded_root("leaf")))
    verified_leaves = recomputed.filter(recomputed["reached"] == root).selectExpr(
        "leaf", "true AS verified"
    )
    leaves = checkpoint(docs.select("doc_id", *aliased_columns(leaf=leaf_digest())))
    return lookup_join(
        leaves, checkpoint(verified_leaves.distinct()), ["leaf"], "left"
    ).selectExpr("doc_id", "leaf", "verified IS NOT NULL AS verified")


def leaf_digest(**overrides: str) -> str:
    """Return SQL that hashes a row's ``LEAF_COLUMNS``, with optional per-column SQL ``overrides``.

    Each value is encoded as its length in bytes, a colon and its text. Null is encoded as ``-``.
    """
    string_exprs = (
        f"CAST({overrides.get(name, name)} AS STRING)" for name in LEAF_COLUMNS
    )
    fields = (
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    )
    return f"sha2(concat({', '.join(fields)}), 256)"


def folded_root(leaf: str) -> str:
    """Return SQL that recomputes the Merkle root from ``leaf`` and the ``witness`` column."""
    return f"aggregate(witness, {leaf}, (node, step) -> sha2(step.left || node || step.right, 256))"


def _group_by_block(nodes: DataFrame, shape: _TreeShape) -> GroupedData:
    block = aliased_columns(block=f"position DIV {shape.block_nodes}")
    return nodes.select("*", *block).groupBy("tree", "block")


def _build_tiers(
    nodes: DataFrame, max_tree_size: int, shape: _TreeShape
) -> list[DataFrame]:
    """Build the tiers bottom-up from ``nodes``. The last tier holds the root of each tree."""

    def compute_block_root(block: pa.Table) -> pa.Table:
        _, digest = shape.append_block(block.sort_by("position"))
        parent_tier_size = -(-block["size"][0].as_py() // shape.block_nodes)
        parent_key = {"tree": block["tree"][:1], "position": block["block"][:1]}
        return pa.table({**parent_key, "size": [parent_tier_size], "digest": [digest]})

    tiers = [nodes]
    while len(tiers) == 1 or shape.block_nodes ** (len(tiers) - 1) < max_tree_size:
        children = tiers[-1].select("tree", "position", "size", "digest")
        tiers.append(
            checkpoint(
                _group_by_block(children, shape).applyInArrow(
                    compute_block_root, _NODE_SCHEMA
                )
            )
        )
    return tiers


def _propagate_witnesses(
    tiers: list[DataFrame],
    parent_tier: DataFrame,
    inherited_cols: list[str],
    shape: _TreeShape,
) -> DataFrame:
    """Propagate witnesses down from ``parent_tier``; return the lowest tier with full witnesses."""

    def add_witnesses(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("position").drop_columns("block")
        builder, _ = shape.append_block(block)
        parent_steps = parent["witness"][0].values
        local_steps = pa.array(
            [(node.left, node.right) for node in builder.subtrees], parent_steps.type
        )
        parent_indices = range(len(local_steps), len(local_steps) + len(parent_steps))
        paths = np.array(
            [[*witness, *parent_indices] for witness in builder.witnesses], np.int64
        )
        steps = pa.concat_arrays([local_steps, parent_steps]).take(paths.ravel())
        offsets = np.arange(len(block) + 1, dtype=np.int32) * paths.shape[1]
        block = block.append_column("witness", pa.ListArray.from_arrays(offsets, steps))
        for name in inherited_cols:
            block = block.append_column(name, pa.repeat(parent[name][0], len(block)))
        return block

    for nodes in reversed(tiers):
        parents = parent_tier.selectExpr(
            "tree", "position AS block", "witness", *inherited_cols
        )
        added_cols = aliased_columns(
            witness=f"CAST(NULL AS {_WITNESS_TYPE})",
            **dict.fromkeys(inherited_cols, "''"),
        )
        schema = nodes.select("*", *added_cols).schema.toNullable()
        cogrouped = _group_by_block(nodes, shape).cogroup(
            parents.groupBy("tree", "block")
        )
        parent_tier = cogrouped.applyInArrow(add_witnesses, schema)
    return parent_tier
