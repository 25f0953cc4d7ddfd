"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame

from billwright.functions.columns import aliased_columns
from billwright.llm.frames import checkpoint
from billwright.operators.joins import lookup_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of an undirected edge list (two columns of one type) with its component.

    Returns ``node`` and ``component``, a deterministically chosen node of that component.
    Self-loops and edges with a null endpoint are ignored, so nodes with no other edges are omitted.

    The graph is contracted until no edges remain. Each iteration assigns hash-based priorities and
    merges every node into its highest-priority neighbour or, if it ranks higher, that neighbour's
    own top neighbour. A star converges in one iteration and a chain in O(log n). Every iteration is
    checkpointed to shared storage, and high-degree nodes are salted to avoid skew.
    """
    edges_df = checkpoint(_deduplicate_edges(edges_df.toDF("a", "b")))
    leader_mappings = []
    while not edges_df.isEmpty():
        leaders_df = _choose_leaders(edges_df, seed=len(leader_mappings))
        leader_mappings.append(leaders_df)
        contracted_df = _relabel(
            _relabel(edges_df, "a", leaders_df), "b", leaders_df, profile=edges_df
        )
        edges_df = checkpoint(_deduplicate_edges(contracted_df))

    labels_df = (
        leader_mappings.pop() if leader_mappings else edges_df.toDF("node", "leader")
    )
    for leaders_df in reversed(leader_mappings):
        labels_df = checkpoint(_relabel(leaders_df, "leader", labels_df))
    return labels_df.withColumnRenamed("leader", "component")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``leader`` it merges into, at most two hops away."""
    priority_expr = f"xxhash64({seed}, {{}})".format
    top_neighbours_df = checkpoint(
        edges_df.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .groupBy("node")
        .agg(*aliased_columns(leader=f"min_by(other, {priority_expr('other')})"))
    )
    outranked_df = top_neighbours_df.filter(
        f"{priority_expr('leader')} < {priority_expr('node')}"
    )
    return checkpoint(_relabel(top_neighbours_df, "leader", outranked_df))


def _relabel(
    df: DataFrame, column: str, leaders_df: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup_df = leaders_df.selectExpr(f"node AS {column}", "leader AS successor")
    return lookup_join(df, lookup_df, [column], "left", profile=profile).selectExpr(
        *(
            f"coalesce(successor, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )
