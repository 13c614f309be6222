"""A batch of polygons stored as flat arrays. Points are represented as complex numbers x + iy."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from arpent.kernels.arrays import offsets, parent_indices, concat_ranges


class Shapes(NamedTuple):
    """Closed rings ordered by shape, with each shell followed by its holes."""

    points: np.ndarray
    ring_size: np.ndarray
    ring_shape: np.ndarray
    is_shell: np.ndarray
    is_multi: np.ndarray

    @property
    def n_shapes(self) -> int:
        return len(self.is_multi)

    @property
    def ring_start(self) -> np.ndarray:
        return offsets(self.ring_size)[:-1]

    @property
    def polygon_size(self) -> np.ndarray:
        """The number of rings in each polygon."""
        return np.diff(np.flatnonzero(self.is_shell), append=len(self.is_shell))

    def total(self, ring_values: np.ndarray | int) -> np.ndarray:
        """Sum a value over the rings of each shape."""
        sums = np.zeros(self.n_shapes, np.result_type(ring_values, np.int64))
        np.add.at(sums, self.ring_shape, ring_values)
        return sums

    def take(self, rows: np.ndarray) -> Shapes:
        """Return the shapes at the given indices."""
        n_rings = self.total(1)
        rings = concat_ranges(offsets(n_rings)[rows], n_rings[rows])
        points = self.points[
            concat_ranges(self.ring_start[rings], self.ring_size[rings])
        ]
        return Shapes(
            points,
            self.ring_size[rings],
            parent_indices(n_rings[rows]),
            self.is_shell[rings],
            self.is_multi[rows],
        )

    def followed_by(self, other: Shapes) -> Shapes:
        """Concatenate this batch with `other`."""
        shifted = other._replace(ring_shape=other.ring_shape + self.n_shapes)
        return Shapes(*map(np.concatenate, zip(self, shifted)))

    def put(self, rows: np.ndarray, replacements: Shapes) -> Shapes:
        """Return a copy of this batch with `replacements` in place of the shapes at `rows`."""
        order = np.arange(self.n_shapes)
        order[rows] = self.n_shapes + np.arange(len(rows))
        return self.followed_by(replacements).take(order)

    def polygons(self) -> Shapes:
        """Explode the batch into one shape per polygon."""
        return self._replace(
            ring_shape=np.cumsum(self.is_shell) - 1,
            is_multi=np.zeros(self.is_shell.sum(), bool),
        )

    def gathered(self, group: np.ndarray, n_groups: int) -> Shapes:
        """Collect the polygons of each group into a single shape."""
        order = np.argsort(group, kind="stable")
        ordered = self.take(order)
        ring_shape = group[order][ordered.ring_shape]
        n_polygons = np.bincount(ring_shape[ordered.is_shell], minlength=n_groups)
        return ordered._replace(ring_shape=ring_shape, is_multi=n_polygons > 1)

    def moved(self, transform: Callable) -> Shapes:
        """Return the shapes with `transform(x, y)` applied to their coordinates."""
        x, y = transform(self.points.real, self.points.imag)
        return self._replace(points=x + 1j * y)

    def keep_points(self, mask: np.ndarray) -> Shapes:
        """Filter the points of each ring by a boolean mask."""
        return self._replace(
            points=self.points[mask],
            ring_size=np.add.reduceat(mask, self.ring_start, dtype=np.int64),
        )

    def keep_rings(self, mask: np.ndarray) -> Shapes:
        """Filter the rings of each shape by a boolean mask."""
        points = self.points[np.repeat(mask, self.ring_size)]
        return Shapes(
            points,
            self.ring_size[mask],
            self.ring_shape[mask],
            self.is_shell[mask],
            self.is_multi,
        )

    def without_repeats(self) -> Shapes:
        """Drop consecutive duplicate points from each ring."""
        keep_mask = self.points != np.roll(self.points, 1)
        keep_mask[self.ring_start] = True
        return self.keep_points(keep_mask)

    def edges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start point, end point and ring index of every edge."""
        tail = concat_ranges(self.ring_start, self.ring_size - 1)
        return (
            self.points[tail],
            self.points[tail + 1],
            parent_indices(self.ring_size - 1),
        )

    def ring_areas(self) -> np.ndarray:
        """Return each ring's shoelace area, positive if anticlockwise. A local origin keeps small rings precise."""
        local = self.points - np.repeat(self.points[self.ring_start], self.ring_size)
        next_local = np.roll(local, -1)
        return (
            np.add.reduceat(
                local.real * next_local.imag - local.imag * next_local.real,
                self.ring_start,
            )
            / 2
        )

    def areas(self) -> np.ndarray:
        """Return the area of each shape (shells minus holes), regardless of ring orientation."""
        return self.total(np.abs(self.ring_areas()) * np.where(self.is_shell, 1, -1))

    def ring_lengths(self) -> np.ndarray:
        edge_lengths = np.abs(self.points - np.roll(self.points, 1))
        edge_lengths[self.ring_start] = 0
        return np.add.reduceat(edge_lengths, self.ring_start)

    def bounds(self) -> np.ndarray:
        """Return xmin, ymin, xmax and ymax of each shape as four rows, with NaN for empty shapes."""
        sizes = self.total(self.ring_size)
        starts = offsets(sizes)[:-1][sizes > 0]
        bbox = np.full((4, self.n_shapes), np.nan)
        axes = self.points.real, self.points.imag
        bbox[:, sizes > 0] = [
            ufunc.reduceat(axis, starts)
            for ufunc in (np.minimum, np.maximum)
            for axis in axes
        ]
        return bbox

    def oriented(self) -> Shapes:
        """Orient the rings of valid shapes so that the interior lies to their left."""
        needs_reversal = (self.ring_areas() > 0) != self.is_shell
        start = self.ring_start[needs_reversal]
        size = self.ring_size[needs_reversal]
        points = self.points.copy()
        points[concat_ranges(start, size)] = self.points[
            concat_ranges(start + size - 1, size, -1)
        ]
        return self._replace(points=points)
