"""Naive reference implementation of connected components."""

from collections.abc import Iterable


def partition(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = frozenset({a, b}).union(
                component_by_node.get(a, ()), component_by_node.get(b, ())
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
