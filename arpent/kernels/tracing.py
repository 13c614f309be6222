"""Build valid polygons from arbitrary rings. Repairing, snapping and merging all share this step.

Edges are noded on a grid, filtered to those with a filled face on exactly one side, and linked into rings.
"""

from collections.abc import Callable

import numpy as np

from arpent.kernels.arrays import components, distinct, offsets, concat_ranges
from arpent.kernels.noding import node_edges
from arpent.kernels.predicates import (
    Edges,
    find_enclosing_rings,
    orientation,
    winding_contributions,
)
from arpent.kernels.shapes import Shapes
from arpent.kernels.validity import VALID, find_shape_faults

# Grid steps per metre when coordinates should be preserved: centimetre coordinates round-trip exactly.
FINE_SCALE = 1e7
# Doubles represent integers and half-integers exactly up to this limit. At FINE_SCALE it exceeds any place on Earth.
MAX_GRID_COORDINATE = 2.0**50
# Approximate batch size for callers, since tracing needs dozens of times the WKB size in working memory.
BYTES_AT_ONCE = 1 << 20


def repair(
    shapes: Shapes, rows: np.ndarray, scale: float = FINE_SCALE, gently: bool = False
) -> Shapes:
    """Replace the shapes at `rows` with valid ones built using the even-odd fill rule."""
    if not len(rows):
        return shapes
    repaired = _polygonize(
        _to_grid(shapes.take(rows), scale), lambda winding: winding % 2 == 1, gently
    )
    return shapes.put(rows, _from_grid(repaired, scale))


def to_oriented_regions(shapes: Shapes) -> Shapes:
    """Repair invalid shapes and orient all rings so that the interior lies to their left."""
    return repair(shapes, np.flatnonzero(find_shape_faults(shapes) != VALID)).oriented()


def snap(shapes: Shapes, scale: float) -> Shapes:
    """Snap every point to the nearest multiple of 1 / `scale`, then repair invalid shapes on the same grid."""
    on_grid = _to_grid(shapes, scale)
    snapped = _from_grid(on_grid, scale)
    is_invalid = find_shape_faults(on_grid) != VALID
    # Two rings that only touch on the grid may cross once their coordinates are scaled back and rounded to doubles.
    multi_ring_rows = np.flatnonzero(~is_invalid & (shapes.total(1) > 1))
    is_invalid[multi_ring_rows] = (
        find_shape_faults(snapped.take(multi_ring_rows)) != VALID
    )
    return repair(snapped, np.flatnonzero(is_invalid), scale, gently=True)


def merge(shapes: Shapes, group: np.ndarray, n_groups: int) -> Shapes:
    """Return the union of each group's shapes, which must be valid and oriented (see `to_oriented_regions`)."""
    grouped = _to_grid(shapes.gathered(group, n_groups), FINE_SCALE)
    union = _polygonize(grouped, lambda winding: winding > 0, gently=False)
    # Earlier merges may have shifted the two sides of a shared boundary apart by a grid step, leaving a sliver hole.
    is_sliver = ~union.is_shell & (-union.ring_areas() < union.ring_lengths())
    return _from_grid(union.keep_rings(~is_sliver), FINE_SCALE)


def get_first_edges(shapes: Shapes) -> Edges:
    """Return the first edge of each ring."""
    return Edges(
        shapes.points[shapes.ring_start],
        shapes.points[shapes.ring_start + 1],
        shapes.ring_shape,
    )


def find_enclosing_shells(
    probes: Edges, shapes: Shapes
) -> tuple[np.ndarray, np.ndarray]:
    """Return (probe, shell) pairs matching each enclosed probe to the smallest enclosing shell of its shape."""
    tail, head, ring = shapes.edges()
    edges = Edges(tail, head, shapes.ring_shape[ring])
    on_shell = (
        shapes.is_shell[ring]
        & (np.bincount(probes.shape, minlength=shapes.n_shapes) > 0)[edges.shape]
    )
    probe, shell = find_enclosing_rings(probes, edges.take(on_shell), ring[on_shell])
    area_order = np.argsort(shapes.ring_areas()[shell])
    innermost = area_order[distinct(probe[area_order])[1]]
    return probe[innermost], shell[innermost]


def _to_grid(shapes: Shapes, scale: float) -> Shapes:
    rounded = np.floor(shapes.points.view(np.float64) * scale + 0.5).clip(
        -MAX_GRID_COORDINATE, MAX_GRID_COORDINATE
    )
    return shapes._replace(points=rounded.view(np.complex128)).without_repeats()


def _from_grid(shapes: Shapes, scale: float) -> Shapes:
    return shapes._replace(
        points=(shapes.points.view(np.float64) / scale).view(np.complex128)
    )


def _polygonize(
    shapes: Shapes, is_filled: Callable[[np.ndarray], np.ndarray], gently: bool
) -> Shapes:
    """Build polygons from the faces whose winding number satisfies `is_filled`."""
    edges, weight = node_edges(shapes, gently)
    # The adjacent faces do not change between two junctions, so one probe per chain of edges is enough.
    start, end, out_edge = _build_nodes(edges)
    chained_edges = np.flatnonzero(np.bincount(np.append(start, end))[end] == 2)
    chain, first = distinct(
        components(chained_edges, out_edge[end[chained_edges]], len(start))
    )
    probe, edge, sign = winding_contributions(
        edges.take(first), edges, loop=components(start, end, len(out_edge))[start]
    )
    winding = np.bincount(probe, sign * weight[edge], len(first))[chain]
    left_filled = is_filled(winding)
    right_filled = is_filled(winding - weight)
    return _assemble_polygons(
        edges.reversed_where(right_filled).take(left_filled != right_filled),
        shapes.n_shapes,
    )


def _build_nodes(edges: Edges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end node of each edge, and one outgoing edge per node."""
    node, out_edge = distinct(
        np.append(edges.tail, edges.head), np.tile(edges.shape, 2)
    )
    return *np.split(node, 2), out_edge


def _find_successors(
    edges: Edges, in_indices: np.ndarray, out_indices: np.ndarray, keep_right: bool
) -> np.ndarray:
    """For each edge entering a junction, return the outgoing edge that turns furthest left (right if `keep_right`)."""
    incoming = edges.take(in_indices)
    outgoing = edges.take(out_indices)
    node, _ = distinct(
        np.append(outgoing.tail, incoming.head),
        np.append(outgoing.shape, incoming.shape),
    )
    start, end = np.split(node, 2)
    out_angle = np.angle(outgoing.head - outgoing.tail)
    in_angle = np.angle(incoming.tail - incoming.head)
    out_order = np.lexsort((out_angle, start))
    in_order = np.lexsort((in_angle, end))
    degree = np.bincount(start)
    first = np.repeat(offsets(degree)[:-1], degree)
    # Incoming and outgoing edges alternate around a node, so one cyclic shift pairs them all.
    shift = keep_right - (
        in_angle[in_order[first]] < out_angle[out_order[first]]
    ).astype(np.int64)
    paired_index = first + (np.arange(len(first)) - first + shift) % np.repeat(
        degree, degree
    )
    return out_indices[out_order[paired_index]][np.argsort(in_order)]


def _find_cycles(successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest index in each item's cycle and the distance to it, using pointer doubling."""
    min_index = np.arange(len(successor))
    distance = np.zeros_like(successor)
    stride = 1
    while (improved := min_index[successor] < min_index).any():
        distance = np.where(improved, distance[successor] + stride, distance)
        min_index = np.where(improved, min_index[successor], min_index)
        successor = successor[successor]
        stride = 2 * stride
    return min_index, distance


def _assemble_polygons(edges: Edges, n_shapes: int) -> Shapes:
    """Assemble polygons from boundary edges that have the interior on their left."""
    successor = _link_edges(edges)
    min_index, distance = _find_cycles(successor)
    ring, first = distinct(min_index)
    size = np.bincount(ring) + 1
    ring_offsets = offsets(size)
    points = np.empty(size.sum(), np.complex128)
    points[ring_offsets[ring + 1] - 1 - distance] = edges.tail
    points[ring_offsets[:-1]] = edges.tail[first]

    # The turn at the leftmost vertex gives a ring's exact orientation, even if its area is too small to be reliable.
    to_leftmost = np.flatnonzero(
        edges.head == np.minimum.reduceat(points, ring_offsets[:-1])[ring]
    )
    to_leftmost = to_leftmost[np.argsort(ring[to_leftmost])]
    is_shell = (
        orientation(
            edges.tail[to_leftmost],
            edges.head[to_leftmost],
            edges.head[successor[to_leftmost]],
        )
        > 0
    )
    return _assign_holes_to_shells(
        Shapes(points, size, edges.shape[first], is_shell, np.zeros(n_shapes, bool))
    )


def _link_edges(edges: Edges) -> np.ndarray:
    """Return each boundary edge's successor, avoiding self-touching rings and disconnected interiors."""
    start, end, out_edge = _build_nodes(edges)
    successor = out_edge[end]
    is_junction = np.bincount(start) > 1
    in_indices = np.flatnonzero(is_junction[end])
    out_indices = np.flatnonzero(is_junction[start])
    # Turning left traces the outline of one face; turning right within that outline splits it where it self-touches.
    successor[in_indices] = _find_successors(
        edges, in_indices, out_indices, keep_right=False
    )
    outline, _ = _find_cycles(successor)
    successor[in_indices] = _find_successors(
        edges._replace(shape=outline), in_indices, out_indices, keep_right=True
    )
    return successor


def _assign_holes_to_shells(rings: Shapes) -> Shapes:
    """Sort rings so that each hole follows its smallest enclosing shell."""
    holes = np.flatnonzero(~rings.is_shell)
    hole, enclosing_shell = find_enclosing_shells(
        get_first_edges(rings).take(holes), rings
    )
    shell = np.arange(len(rings.ring_size))
    shell[holes[hole]] = enclosing_shell

    order = np.lexsort((~rings.is_shell, shell, rings.ring_shape))
    size = rings.ring_size[order]
    points = rings.points[concat_ranges(rings.ring_start[order], size)]
    return Shapes(
        points,
        size,
        rings.ring_shape[order],
        rings.is_shell[order],
        rings.total(rings.is_shell) > 1,
    )
