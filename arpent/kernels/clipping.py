"""Clipping and subdivision of shapes along axis-aligned lines.

A clipped ring may overlap itself along the clip line. Areas and point-in-polygon tests remain correct, but such a
ring is invalid until repaired.
"""

from collections.abc import Sequence

import numpy as np

from arpent.kernels.shapes import Shapes


def clip(shapes: Shapes, bbox: Sequence[np.ndarray]) -> Shapes:
    """Clip each shape to its own box. `bbox` holds four arrays: xmin, ymin, xmax and ymax."""
    for bound, normal in zip(bbox, (-1, -1j, 1, 1j)):
        shapes = _clip_to_half_plane(
            shapes, np.full(shapes.n_shapes, normal, complex), bound * (1 + 1j)
        )
    return shapes


def subdivide(
    shapes: Shapes, max_points: int, widths: tuple[float, float]
) -> tuple[Shapes, np.ndarray]:
    """Recursively bisect shapes until each part fits the smaller width, or the larger with at most `max_points` points.

    Returns the parts in input order, with the index of each part's source shape.
    """
    xmin, ymin, xmax, ymax = shapes.bounds()
    n_points = shapes.total(shapes.ring_size)
    needs_split = np.maximum(xmax - xmin, ymax - ymin) > np.where(
        n_points > max_points, *widths
    )
    unsplit_idx = np.flatnonzero(~needs_split & (n_points > 0))
    if not needs_split.any():
        return shapes.take(unsplit_idx), unsplit_idx

    split_idx = np.repeat(np.flatnonzero(needs_split), 2)
    outward_normal = np.where(xmax - xmin > ymax - ymin, 1, 1j)[split_idx] * np.tile(
        (1, -1), needs_split.sum()
    )
    midpoint = ((xmin + xmax) / 2 + 1j * (ymin + ymax) / 2)[split_idx]
    parts, half_idx = subdivide(
        _clip_to_half_plane(shapes.take(split_idx), outward_normal, midpoint),
        max_points,
        widths,
    )
    source_idx = np.append(unsplit_idx, split_idx[half_idx])
    order = np.argsort(source_idx, kind="stable")
    return shapes.take(unsplit_idx).followed_by(parts).take(order), source_idx[order]


def _clip_to_half_plane(
    shapes: Shapes, outward_normal: np.ndarray, line_point: np.ndarray
) -> Shapes:
    """Clip each shape to the half-plane defined by a point and an outward normal (Sutherland and Hodgman 1974)."""
    shape_idx = np.repeat(shapes.ring_shape, shapes.ring_size)
    # Rotate so that every clip line is vertical with the inside on its left. Rotations by 90 degrees are exact.
    points = shapes.points * outward_normal.conj()[shape_idx]
    clip_x = (line_point * outward_normal.conj()).real[shape_idx]
    prev_points = np.roll(points, 1)
    is_inside = points.real <= clip_x
    is_crossing = is_inside != np.roll(is_inside, 1)
    is_inside[shapes.ring_start] = is_crossing[shapes.ring_start] = False
    delta = np.where(is_crossing, points - prev_points, 1)
    intersections = clip_x + 1j * (
        prev_points.imag + (clip_x - prev_points.real) / delta.real * delta.imag
    )

    clipped_points = (
        np.column_stack((intersections, points)) * outward_normal[shape_idx, None]
    )[np.column_stack((is_crossing, is_inside))]
    ring_size = np.add.reduceat(
        is_crossing.astype(np.int64) + is_inside, shapes.ring_start
    )
    has_points = ring_size > 0
    ring_end = np.cumsum(ring_size[has_points])
    closed_points = np.insert(
        clipped_points, ring_end, clipped_points[ring_end - ring_size[has_points]]
    )
    ring_shape = shapes.ring_shape[has_points]
    is_shell = shapes.is_shell[has_points] | (np.diff(ring_shape, prepend=-1) > 0)
    return Shapes(
        closed_points, ring_size[has_points] + 1, ring_shape, is_shell, shapes.is_multi
    )
