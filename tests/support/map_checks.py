"""Assertions that check whether geometries are suitable for a web map."""

import math
import random
from itertools import pairwise

from tests.support import geometry as slow


def assert_snapped_to_grid(shape) -> None:
    assert slow.is_valid(shape)
    assert all(
        value == round(value, 5) for point in slow.get_points(shape) for value in point
    )
    assert all(a != b for points in slow.get_rings(shape) for a, b in pairwise(points))


def assert_differs_only_near_rings(source, result_in_degrees, metres: float) -> None:
    result = slow.moved(result_in_degrees, slow.to_metres)
    rng = random.Random(0)
    for x, y in (
        rng.choices(slow.get_points(source + result), k=25) if source or result else ()
    ):
        sample_point = x + rng.uniform(-3, 3) * metres, y + rng.uniform(-3, 3) * metres
        if slow.contains(source, sample_point) != slow.contains(result, sample_point):
            assert slow.distance_to_rings(source, sample_point) <= metres


def assert_within_point_budget(sources, results) -> None:
    reference_counts = (
        len(slow.douglas_peucker(points, 10))
        for shape in sources
        for points in slow.get_rings(shape)
    )
    assert sum(len(slow.get_points(shape)) for shape in results) <= 1.25 * sum(
        max(5, count) for count in reference_counts
    )


def assert_map_ready(sources, results) -> None:
    for source, result in zip(sources, results, strict=True):
        assert_snapped_to_grid(result)
        assert_differs_only_near_rings(source, result, metres=12)
    assert_within_point_budget(sources, results)
    large_shapes = [
        (source, result)
        for source, result in zip(sources, results)
        if slow.measured_area(source) > 100
    ]
    assert sum(
        slow.is_valid(source) for source, result in large_shapes if not result
    ) <= 0.01 * len(large_shapes)


def assert_same_points(shape, expected) -> None:
    assert [list(map(len, polygon)) for polygon in shape] == [
        list(map(len, polygon)) for polygon in expected
    ]
    assert all(
        math.dist(*points) < 1e-9
        for points in zip(slow.get_points(shape), slow.get_points(expected))
    )
