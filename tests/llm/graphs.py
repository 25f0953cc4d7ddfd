"""Naive reference helpers for checking connected components."""

from collections import defaultdict


def groups_of(nodes, edges) -> set[frozenset]:
    """Return the connected components of a graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def partition(node_labels) -> set[frozenset]:
    """Group ``(node, label)`` pairs by label and return the node sets."""
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))
