"""Edge noding on an integer grid by snap rounding (Hobby 1999), which eliminates all crossings."""

import numpy as np

from arpent.kernels.arrays import distinct
from arpent.kernels.predicates import (
    Edges,
    find_candidate_pairs,
    is_proper_crossing,
    endpoint_orientations,
    find_overlaps_in_windows,
    orientation,
)
from arpent.kernels.shapes import Shapes


def node_edges(shapes: Shapes, snap_only_if_crossing: bool) -> tuple[Edges, np.ndarray]:
    """Return edges that meet only at endpoints, and each edge's weight: forward minus reverse ring traversals."""
    tail, head, ring_idx = shapes.edges()
    edges, weights = _sum_edge_weights(
        Edges(tail, head, shapes.ring_shape[ring_idx]), np.ones(len(ring_idx))
    )
    split_edges, source_idx = _split_at_intersections(
        edges, shapes.n_shapes, snap_only_if_crossing
    )
    edges, weights = _sum_edge_weights(split_edges, weights[source_idx])
    return edges.reversed_where(weights < 0), np.abs(weights)


def _sum_edge_weights(edges: Edges, weights: np.ndarray) -> tuple[Edges, np.ndarray]:
    """Deduplicate edges and sum their weights. Opposite edges, as in a spike or a shared boundary, cancel out."""
    is_leftward = edges.head < edges.tail
    edges = edges.reversed_where(is_leftward)
    edge_ids, first_idx = distinct(*edges)
    net_weights = np.bincount(edge_ids, np.where(is_leftward, -weights, weights))
    return edges.take(first_idx[net_weights != 0]), net_weights[net_weights != 0]


def _split_at_intersections(
    edges: Edges, n_shapes: int, snap_only_if_crossing: bool
) -> tuple[Edges, np.ndarray]:
    """Split edges into segments that meet only at endpoints; also return each segment's source edge index.

    An edge is snapped to the centre of every hot pixel (a grid cell containing a vertex or crossing) it passes through.
    With `snap_only_if_crossing`, shapes without crossings are not snapped, only split at vertices exactly on an edge.
    """
    i, j = find_candidate_pairs(edges)
    edges_a, edges_b = edges.take(i), edges.take(j)
    pair_idx = np.flatnonzero(
        ~(
            _is_monotone_continuation(edges_a, edges_b)
            | _is_monotone_continuation(edges_b, edges_a)
        )
    )
    edges_a = edges_a.take(pair_idx)
    edges_b = edges_b.take(pair_idx)
    is_crossing = is_proper_crossing(endpoint_orientations(edges_a, edges_b))
    needs_snap = np.full(n_shapes, not snap_only_if_crossing)
    needs_snap[edges_a.shape[is_crossing]] = True

    candidate_idx = np.flatnonzero(np.bincount(np.append(i[pair_idx], j[pair_idx])))
    candidates = edges.take(candidate_idx)
    nodes = np.concatenate(
        (
            candidates.tail,
            candidates.head,
            _round_intersections(edges_a.take(is_crossing), edges_b.take(is_crossing)),
        )
    )
    node_shape = np.concatenate(
        (candidates.shape, candidates.shape, edges_a.shape[is_crossing])
    )
    match_idx, node_idx = find_overlaps_in_windows(
        candidates, Edges(nodes, nodes, node_shape)
    )
    is_interior = (nodes[node_idx] != candidates.tail[match_idx]) & (
        nodes[node_idx] != candidates.head[match_idx]
    )
    edge_idx = candidate_idx[match_idx[is_interior]]
    centres = nodes[node_idx[is_interior]]
    intersects = _intersects_cell(
        edges.take(edge_idx), centres, needs_snap[edges.shape[edge_idx]]
    )
    return _split_at_points(edges, edge_idx[intersects], centres[intersects])


def _is_monotone_continuation(edges_a: Edges, edges_b: Edges) -> np.ndarray:
    """Check whether the first edge ends where the second starts and both increase in x, so they share only that point."""
    return (
        (edges_a.head == edges_b.tail)
        & (edges_a.tail.real < edges_a.head.real)
        & (edges_b.tail.real < edges_b.head.real)
    )


def _intersects_cell(
    edges: Edges, centres: np.ndarray, use_full_cell: np.ndarray
) -> np.ndarray:
    """Check whether a left-to-right edge intersects a grid cell, or its centre where `use_full_cell` is false.

    Only the lower-left corner of a cell belongs to it; the other three corners are excluded.
    """
    is_upward = edges.head.imag > edges.tail.imag
    corner_offset = np.where(is_upward, -0.5 + 0.5j, -0.5 - 0.5j) * use_full_cell
    left_corner_side, right_corner_side = (
        orientation(edges.tail, edges.head, centres + offset)
        for offset in (corner_offset, -corner_offset)
    )
    return (left_corner_side * right_corner_side < 0) | (
        (left_corner_side == 0) & ~(is_upward & use_full_cell)
    )


def _split_at_points(
    edges: Edges, edge_idx: np.ndarray, points: np.ndarray
) -> tuple[Edges, np.ndarray]:
    """Split edges at the given points; return the segments and each segment's source edge index."""
    delta = points - edges.tail[edge_idx]
    order = np.lexsort((np.abs(delta.real) + np.abs(delta.imag), edge_idx))
    order = order[distinct(edge_idx[order], points[order])[1]]
    edge_idx, points = edge_idx[order], points[order]
    source_idx = np.insert(np.arange(len(edges.tail)), edge_idx, edge_idx)
    return (
        Edges(
            np.insert(edges.tail, edge_idx + 1, points),
            np.insert(edges.head, edge_idx, points),
            edges.shape[source_idx],
        ),
        source_idx,
    )


def _round_intersections(edges_a: Edges, edges_b: Edges) -> np.ndarray:
    """Return the grid point nearest to each edge pair's intersection, computed with arbitrary-precision integers."""
    to_int = np.frompyfunc(int, 1, 1)
    a, b, c, d = (
        to_int(np.array((point.real, point.imag)))
        for point in (edges_a.tail, edges_a.head, edges_b.tail, edges_b.head)
    )
    u, v, w = b - a, d - c, c - a
    denominator = u[0] * v[1] - u[1] * v[0]
    numerator = w[0] * v[1] - w[1] * v[0]
    x, y = (a + (2 * u * numerator + denominator) // (2 * denominator)).astype(
        np.float64
    )
    return x + 1j * y
