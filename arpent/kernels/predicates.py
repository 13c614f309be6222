"""Exact geometric predicates on edges, and the bounding-box search for candidate pairs."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from arpent.kernels.arrays import (
    distinct,
    chunk_by_size,
    offsets,
    parent_indices,
    concat_ranges,
)

# Relative error of a 2 x 2 determinant in doubles (Shewchuk 1997), rounded up.
DETERMINANT_ERROR_BOUND = 4e-16
# Bounding boxes are clipped to this limit so that sums and differences of extreme coordinates do not overflow.
COORDINATE_LIMIT = 1e150
# Shape, band and x position are packed into one 64-bit sort key; band and position each take this many values.
KEY_STEPS = 1 << 19
CANDIDATE_BATCH_SIZE = 1 << 20
RAY_BATCH_SIZE = 1 << 11


class Edges(NamedTuple):
    """Directed edges. Only edges of the same shape are ever compared."""

    tail: np.ndarray
    head: np.ndarray
    shape: np.ndarray

    def take(self, selection: np.ndarray) -> Edges:
        return Edges(self.tail[selection], self.head[selection], self.shape[selection])

    def reversed_where(self, mask: np.ndarray) -> Edges:
        return Edges(
            np.where(mask, self.head, self.tail),
            np.where(mask, self.tail, self.head),
            self.shape,
        )

    def boxes(self) -> list[np.ndarray]:
        """Return the bounding box of each edge as xmin, ymin, xmax and ymax arrays."""
        axes = (self.tail.real, self.head.real), (self.tail.imag, self.head.imag)
        return [ufunc(*axis) for ufunc in (np.minimum, np.maximum) for axis in axes]


def orientation(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return 1 where `c` is left of the line from `a` to `b`, -1 where it is right and 0 where exactly collinear."""
    u, v = b - a, c - a
    left, right = u.real * v.imag, u.imag * v.real
    side = np.sign(left - right)
    uncertain = np.flatnonzero(
        (np.abs(left - right) < DETERMINANT_ERROR_BOUND * np.abs(left + right))
        & (b != c)
    )
    coords = np.stack((a[uncertain], b[uncertain], c[uncertain]), axis=1).view(
        np.float64
    )
    needs_exact = (2 * coords % 1 != 0).any(axis=1) | (
        np.abs(left[uncertain]) > 2.0**50
    )
    for index, triangle in zip(uncertain[needs_exact], coords[needs_exact].tolist()):
        ax, ay, bx, by, cx, cy = map(Fraction, triangle)
        side[index] = np.sign((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))
    return side


def endpoint_orientations(first: Edges, second: Edges) -> np.ndarray:
    """Return four rows: the orientations of the tail and head of `second` relative to `first`, then vice versa."""
    pairs = (first, second), (second, first)
    return np.array(
        [
            orientation(line.tail, line.head, end)
            for line, other in pairs
            for end in (other.tail, other.head)
        ]
    )


def is_proper_crossing(orientations: np.ndarray) -> np.ndarray:
    """Return whether two edges cross rather than just touch, given their `endpoint_orientations`."""
    return (orientations[0] * orientations[1] < 0) & (
        orientations[2] * orientations[3] < 0
    )


def find_overlaps_in_windows(
    windows: Edges, items: Edges
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-shape (window, item) pairs with intersecting boxes and the item's xmin in the window's x range.

    Each shape is partitioned into horizontal bands a few edges high and each band is sorted by x, so a window is
    only compared with nearby items.
    """
    combined = (
        windows
        if windows is items
        else Edges(*map(np.concatenate, zip(windows, items)))
    )
    item_offset = len(combined.shape) - len(items.shape)
    xmin, ymin, xmax, ymax = (
        bound.clip(-COORDINATE_LIMIT, COORDINATE_LIMIT) for bound in combined.boxes()
    )
    west, east = _quantize_intervals(xmin, xmax, combined.shape, 0)
    mean_height = np.bincount(combined.shape, ymax - ymin) / np.maximum(
        np.bincount(combined.shape), 1
    )
    min_band, max_band = _quantize_intervals(
        ymin, ymax, combined.shape, 6 * mean_height
    )

    box = parent_indices(max_band - min_band + 1)
    band = concat_ranges(min_band, max_band - min_band + 1)
    key_prefix = (combined.shape[box] * KEY_STEPS + band) * KEY_STEPS
    key = key_prefix + west[box]
    n_windows, items_start = np.searchsorted(box, (len(windows.shape), item_offset))
    order = items_start + np.argsort(key[items_start:])
    first = np.searchsorted(key[order], key[:n_windows])
    n_candidates = (
        np.searchsorted(key[order], (key_prefix + east[box])[:n_windows], "right")
        - first
    )

    matches = []
    split_points = (
        np.flatnonzero(np.diff(offsets(n_candidates)[1:] // CANDIDATE_BATCH_SIZE)) + 1
    )
    for batch in np.split(np.arange(n_windows), split_points):
        entry = np.repeat(batch, n_candidates[batch])
        i = box[entry]
        j = box[order[concat_ranges(first[batch], n_candidates[batch])]]
        y_overlaps = np.flatnonzero((ymin[i] <= ymax[j]) & (ymin[j] <= ymax[i]))
        entry = entry[y_overlaps]
        i = i[y_overlaps]
        j = j[y_overlaps]
        is_match = (
            (xmin[i] <= xmin[j])
            & (xmin[j] <= xmax[i])
            & (band[entry] == np.maximum(min_band[i], min_band[j]))
        )
        matches.append((i[is_match], j[is_match] - item_offset))
    return tuple(np.concatenate(matches, axis=1))


def find_candidate_pairs(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique pairs of same-shape edges whose bounding boxes intersect."""
    i, j = find_overlaps_in_windows(edges, edges)
    xmin = np.minimum(edges.tail.real, edges.head.real)
    is_canonical = (xmin[i] < xmin[j]) | (i < j)
    return i[is_canonical], j[is_canonical]


def winding_contributions(
    probes: Edges, edges: Edges, loop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (probe, edge, sign) triples whose signs sum to the winding number of the edges around each probe.

    A probe represents a test point just past its tail and just to its left, so it never lies on an edge. A ray is
    cast west from that point, but only against closed loops whose bounding box contains it; the others contribute 0.
    """
    loop_id, first = distinct(loop)
    xmin, ymin, xmax, ymax = edges.boxes()
    (west, east), (south, north) = _group_extents(xmin, xmax, loop_id), _group_extents(
        ymin, ymax, loop_id
    )
    loop_boxes = Edges(west + 1j * south, east + 1j * north, edges.shape[first])
    candidate_loop, probe = find_overlaps_in_windows(
        loop_boxes, probes._replace(head=probes.tail)
    )

    rays = Edges(
        probes.tail[probe],
        west[candidate_loop] + 1j * probes.tail.imag[probe],
        candidate_loop,
    )
    ray, edge = find_overlaps_in_windows(rays, edges._replace(shape=loop_id))
    return probe[ray], edge, _ray_crossings(probes.take(probe[ray]), edges.take(edge))


def find_enclosing_rings(
    probes: Edges, edges: Edges, ring: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (probe, ring) pairs where the ring encloses the probe."""
    probe, edge, sign = winding_contributions(probes, edges, ring)
    pair_id, first = distinct(probe, ring[edge])
    enclosing = first[np.bincount(pair_id, sign) != 0]
    return probe[enclosing], ring[edge[enclosing]]


def boxes_intersect_ring(boxes: Edges, ring: Edges) -> np.ndarray:
    """Return whether each box, given as its min-to-max diagonal, intersects a ring's boundary or lies inside it."""
    ring, west = (
        ring.reversed_where(ring.head.imag < ring.tail.imag),
        ring.tail.real.min(),
    )
    intersects = np.zeros(len(boxes.shape), bool)
    for chunk in chunk_by_size(np.ones_like(boxes.shape), RAY_BATCH_SIZE):
        batch = boxes.take(chunk)
        box, edge = find_overlaps_in_windows(
            batch._replace(tail=west + 1j * batch.tail.imag), ring
        )
        (low, high, _), (tail, head, _) = batch.take(box), ring.take(edge)
        crosses_ray = (
            (tail.imag <= low.imag)
            & (low.imag < head.imag)
            & (orientation(tail, head, low) < 0)
        )
        intersects[chunk] = (
            np.bincount(box[crosses_ray], minlength=len(batch.shape)) % 2
        )

        nearby = np.flatnonzero(np.maximum(tail.real, head.real) >= low.real)
        corners = (
            x.real[nearby] + 1j * y.imag[nearby]
            for x in (low, high)
            for y in (low, high)
        )
        intersects_edge = (
            np.abs(
                sum(
                    orientation(tail[nearby], head[nearby], corner)
                    for corner in corners
                )
            )
            < 4
        )
        intersects[chunk.start + box[nearby[intersects_edge]]] = True
    return intersects


def _ray_crossings(probe: Edges, edge: Edges) -> np.ndarray:
    """Return 1 where the edge crosses the probe's westward ray downwards, -1 where upwards and 0 otherwise."""
    direction = probe.head - probe.tail
    ray_y = probe.tail.imag
    shifts_down = (direction.imag < 0) | ((direction.imag == 0) & (direction.real < 0))
    tail_above, head_above = (
        np.where(y == ray_y, shifts_down, y > ray_y)
        for y in (edge.tail.imag, edge.head.imag)
    )
    crossing_sign = tail_above.astype(np.int64) - head_above
    # Break ties by the probe's direction if it starts on the edge, and by its leftward offset if they are collinear.
    side = orientation(edge.tail, edge.head, probe.tail)
    side = np.where(side == 0, orientation(edge.tail, edge.head, probe.head), side)
    side = np.where(
        side == 0, np.sign((direction.conj() * (edge.head - edge.tail)).real), side
    )
    return crossing_sign * (side == crossing_sign)


def _group_extents(
    low: np.ndarray, high: np.ndarray, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of `low` and the maximum of `high` for each group."""
    start, stop = (
        np.full(group.max(initial=-1) + 1, bound) for bound in (np.inf, -np.inf)
    )
    np.minimum.at(start, group, low)
    np.maximum.at(stop, group, high)
    return start, stop


def _quantize_intervals(
    low: np.ndarray, high: np.ndarray, shape: np.ndarray, min_step: np.ndarray | float
):
    """Quantize interval endpoints to integer steps from their shape's minimum, always below KEY_STEPS."""
    start, stop = _group_extents(low, high, shape)
    step = np.maximum(
        (stop - start) / (KEY_STEPS - 1), np.maximum(min_step, np.finfo(float).tiny)
    )
    start, step = start[shape], step[shape]
    return ((low - start) / step).astype(np.int64), ((high - start) / step).astype(
        np.int64
    )
