"""OGC Simple Features validity checks, evaluated exactly on the stored doubles."""

from collections.abc import Iterator

import numpy as np

from arpent.kernels.arrays import components, distinct, offsets
from arpent.kernels.predicates import (
    Edges,
    find_candidate_pairs,
    is_proper_crossing,
    find_enclosing_rings,
    endpoint_orientations,
    orientation,
)
from arpent.kernels.shapes import Shapes

# If a shape has several faults, the one with the highest code is reported.
(
    VALID,
    SPLIT_INTERIOR,
    NESTED_SHELL,
    STRAY_HOLE,
    SELF_TOUCH,
    CROSSING,
    DOUBLED_EDGE,
    FLAT_RING,
) = range(8)
FAULT_REASONS = {
    SPLIT_INTERIOR: "holes cut the interior in two",
    NESTED_SHELL: "members overlap",
    STRAY_HOLE: "a hole lies outside its shell or inside another ring",
    SELF_TOUCH: "a ring touches itself",
    CROSSING: "edges cross",
    DOUBLED_EDGE: "edges run along each other",
    FLAT_RING: "a ring encloses no area",
}

# Pairs of a fault code and the indices of the affected rings.
Faults = Iterator[tuple[int, np.ndarray]]


def find_shape_faults(shapes: Shapes) -> np.ndarray:
    """Return a fault code per shape."""
    fault = np.full(shapes.n_shapes, VALID)
    np.maximum.at(fault, shapes.ring_shape, find_ring_faults(shapes))
    return fault


def find_ring_faults(shapes: Shapes) -> np.ndarray:
    """Return a fault code per ring. A fault involving two rings is reported for both."""
    needs_check = (shapes.total(1) > 1) | (shapes.total(~_is_star_shaped(shapes)) > 0)
    to_check = shapes.take(np.flatnonzero(needs_check)).without_repeats()
    tail, head, ring = to_check.edges()
    edges = Edges(tail, head, to_check.ring_shape[ring])
    detected_faults = np.where(to_check.ring_size < 4, FLAT_RING, VALID)
    for code, rings in (
        *_find_intersection_faults(to_check, edges, ring),
        *_find_nesting_faults(to_check, edges, ring),
    ):
        detected_faults[rings] = np.maximum(detected_faults[rings], code)

    fault = np.full(len(shapes.ring_size), VALID)
    fault[needs_check[shapes.ring_shape]] = detected_faults
    return fault


def _is_star_shaped(shapes: Shapes) -> np.ndarray:
    """Return whether each ring winds monotonically once around its mean point. Most do, and such rings are simple."""
    start, size = shapes.ring_start, shapes.ring_size
    radial = shapes.points - np.repeat(
        np.add.reduceat(shapes.points, start) / size, size
    )
    next_radial = np.roll(radial, -1)
    next_radial[start + size - 1] = radial[start]
    left = radial.real * next_radial.imag
    right = radial.imag * next_radial.real
    sweep_sign = np.sign(left - right) * (np.abs(left - right) > 1e-12 * np.abs(left))
    half_turns = np.add.reduceat(
        (radial.imag > 0) != (next_radial.imag > 0), start, dtype=np.int64
    )
    return (np.abs(np.add.reduceat(sweep_sign, start)) == size - 1) & (half_turns == 2)


def _find_intersection_faults(shapes: Shapes, edges: Edges, ring: np.ndarray) -> Faults:
    """Yield the faults caused by edges that cross, overlap or touch."""
    pair = np.array(find_candidate_pairs(edges))
    first = edges.take(pair[0])
    second = edges.take(pair[1])
    side = endpoint_orientations(first, second)
    yield CROSSING, ring[pair[:, is_proper_crossing(side)]]

    low, high = (
        np.array([ufunc(e.tail, e.head) for e in (first, second)])
        for ufunc in (np.minimum, np.maximum)
    )
    is_collinear = ~side.any(axis=0)
    yield DOUBLED_EDGE, ring[
        pair[:, is_collinear & (low.max(axis=0) < high.min(axis=0))]
    ]

    # Edges are half-open (tail included, head excluded), so consecutive edges in a ring do not count as touching.
    on_first = (
        (side[0] == 0)
        & (low[0] <= second.tail)
        & (second.tail <= high[0])
        & (second.tail != first.head)
    )
    on_second = (
        (side[2] == 0)
        & (low[1] <= first.tail)
        & (first.tail <= high[1])
        & (first.tail != second.head)
    )
    touch = on_first | on_second
    yield from _find_touch_faults(
        shapes,
        edges,
        ring,
        pair[:, touch],
        np.where(on_first, second.tail, first.tail)[touch],
    )


def _find_touch_faults(
    shapes: Shapes, edges: Edges, ring: np.ndarray, pair: np.ndarray, point: np.ndarray
) -> Faults:
    """Yield the faults at points where pairs of edges touch. Two different rings may touch but must not cross."""
    same_ring = ring[pair[0]] == ring[pair[1]]
    yield SELF_TOUCH, ring[pair[0, same_ring]]

    edge_offsets = offsets(shapes.ring_size - 1)
    previous = (
        np.where(pair == edge_offsets[ring[pair]], edge_offsets[ring[pair] + 1], pair)
        - 1
    )
    before = np.where(edges.tail[pair] == point, edges.tail[previous], edges.tail[pair])
    after = edges.head[pair]
    # A point is left of a left turn only if it is left of both edges; for a right turn, either edge is enough.
    turn = orientation(before[0], point, after[0])
    enters_from_left, exits_to_left = (
        orientation(before[0], point, end) + orientation(point, after[0], end) > turn
        for end in (before[1], after[1])
    )
    yield CROSSING, ring[pair[:, (enters_from_left != exits_to_left) & ~same_ring]]
    yield SPLIT_INTERIOR, _find_rings_in_cycles(
        shapes, ring[pair].ravel(), np.tile(point, 2)
    )


def _find_rings_in_cycles(
    shapes: Shapes, ring: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return the rings whose touch points form a cycle within one polygon, disconnecting its interior."""
    _, unique_indices = distinct(ring, point)
    ring, n_rings = ring[unique_indices], len(shapes.ring_size)
    point_id, _ = distinct(np.cumsum(shapes.is_shell)[ring], point[unique_indices])
    component = components(ring, n_rings + point_id, n_rings + len(ring))
    n_links, n_nodes = (
        np.bincount(labels, minlength=len(component))
        for labels in (component[ring], component)
    )
    return ring[(n_links >= n_nodes)[component[ring]]]


def _find_nesting_faults(shapes: Shapes, edges: Edges, ring: np.ndarray) -> Faults:
    """Yield nesting faults. A shell must be at an even depth, and a hole directly inside its own shell."""
    n_rings = len(shapes.ring_size)
    is_multi_ring = (shapes.total(1) > 1)[edges.shape]
    edges = edges.take(is_multi_ring)
    ring = ring[is_multi_ring]
    first = np.flatnonzero(np.diff(ring, prepend=-1))
    probe, outer = find_enclosing_rings(edges.take(first), edges, ring)
    inner = ring[first[probe]]
    inner, outer = inner[inner != outer], outer[inner != outer]

    shell = np.maximum.accumulate(np.arange(n_rings) * shapes.is_shell)
    depth = np.bincount(inner, minlength=n_rings)
    in_own_shell = np.bincount(inner[outer == shell[inner]], minlength=n_rings) > 0
    for code, misplaced in (
        (NESTED_SHELL, shapes.is_shell & (depth % 2 == 1)),
        (STRAY_HOLE, ~shapes.is_shell & ~(in_own_shell & (depth == depth[shell] + 1))),
    ):
        yield code, np.concatenate(
            (np.flatnonzero(misplaced), shell[misplaced], outer[misplaced[inner]])
        )
