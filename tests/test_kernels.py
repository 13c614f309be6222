"""Test the batch kernels against brute-force references, using a tiny grid so that degenerate cases are common."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arpent.kernels import clipping, lambert, tracing, validity, wkb
from arpent.kernels.arrays import components
from arpent.kernels.predicates import orientation
from arpent.operators import dissolve
from tests.support import geometry as slow
from tests.support.geometry import ring, square


def shapes_to_batch(shapes):
    return wkb.decode(pa.array(map(slow.to_wkb, shapes), pa.binary()))[0]


def batch_to_shapes(batch):
    return [slow.from_wkb(value) for value in wkb.encode(batch).to_pylist()]


def random_unconstrained_shape(draw, size):
    def random_ring():
        return ring(
            *(
                draw.randint(0, size)
                for _ in range(2 * draw.choice((3, 3, 3, 4, 4, 5, 7)))
            )
        )

    def random_small_ring():
        x = draw.randint(0, size - 2)
        y = draw.randint(0, size - 2)
        return ring(*(start + draw.randint(0, 2) for _ in range(3) for start in (x, y)))

    def random_polygon():
        shell = draw.choice(
            (random_ring, random_small_ring, lambda: square(0, 0, size))
        )()
        return [
            shell,
            *(
                draw.choice((random_ring, random_small_ring, random_small_ring))()
                for _ in range(draw.choice((0, 0, 1, 2)))
            ),
        ]

    return [random_polygon() for _ in range(draw.choice((1, 1, 1, 2)))]


def random_radial_ring(draw, x, y, radius):
    angles = sorted(draw.uniform(0, 2 * np.pi) for _ in range(draw.randint(5, 30)))
    points = [
        complex(x, y) + radius * draw.uniform(0.3, 1) * np.exp(1j * angle)
        for angle in angles
    ]
    return ring(
        *(
            round(float(value), 2)
            for point in points
            for value in (point.real, point.imag)
        )
    )


@pytest.fixture(params=[3, 6, 20], scope="module")
def tangles(request):
    rng = random.Random(request.param)
    return [random_unconstrained_shape(rng, request.param) for _ in range(700)]


@pytest.fixture(scope="module")
def blobs():
    rng = random.Random(1)

    def random_hole():
        return random_radial_ring(rng, rng.uniform(-15, 15), rng.uniform(-15, 15), 6)

    return [
        [
            [
                random_radial_ring(rng, 0, 0, 40),
                *(random_hole() for _ in range(rng.randint(0, 2))),
            ]
        ]
        for _ in range(400)
    ]


def test_validity_matches_brute_force(tangles):
    is_valid = validity.find_shape_faults(shapes_to_batch(tangles)) == validity.VALID
    assert is_valid.tolist() == list(map(slow.is_valid, tangles))
    assert 0.1 < is_valid.mean() < 0.9


@pytest.mark.parametrize(
    ("shape", "fault"),
    [
        ([[square(0, 0, 4), ring(0, 2, 2, 1, 2, 3)]], validity.VALID),
        (
            [[square(0, 0, 9), square(1, 1, 7)], [square(2, 2, 5), square(3, 3)]],
            validity.VALID,
        ),
        ([[square(0, 0)], [square(1, 1)]], validity.VALID),
        ([[square(0, 0, 4), ring(0, 2, 2, 1, 4, 2)]], validity.SPLIT_INTERIOR),
        ([[square(0, 0, 4)], [square(1, 1)]], validity.NESTED_SHELL),
        ([[square(0, 0), square(5, 5)]], validity.STRAY_HOLE),
        ([[square(0, 0, 9), square(1, 1, 7), square(2, 2)]], validity.STRAY_HOLE),
        ([[ring(0, 0, 4, 0, 4, 4, 2, 0, 0, 4)]], validity.SELF_TOUCH),
        ([[ring(0, 0, 4, 4, 4, 0, 0, 4)]], validity.CROSSING),
        ([[square(0, 0, 4), ring(2, 2, 4, 1, 6, 2, 4, 3)]], validity.CROSSING),
        ([[square(0, 0)], [square(1, 0)]], validity.DOUBLED_EDGE),
        ([[square(0, 0)[:-1] + square(0, 0)]], validity.DOUBLED_EDGE),
        ([[ring(1, 1, 1, 1, 1, 1)]], validity.FLAT_RING),
    ],
)
def test_validity_reports_fault_code(shape, fault):
    assert validity.find_shape_faults(shapes_to_batch([shape])).tolist() == [fault]
    assert slow.is_valid(shape) == (fault == validity.VALID)


def test_repair_returns_valid_even_odd_region(tangles):
    far_from_origin = [
        slow.moved(shape, lambda x, y: (650_000.01 + 3.3 * x, 7_000_000.07 + 3.3 * y))
        for shape in tangles
    ]
    for source, result in zip(
        tangles + far_from_origin,
        batch_to_shapes(
            tracing.to_oriented_regions(shapes_to_batch(tangles + far_from_origin))
        ),
    ):
        assert slow.is_valid(result), source
        assert slow.symmetric_difference_area(source, result) < 1e-4, source


@pytest.mark.parametrize("scale", [1, 1 / 2, 1 / 4])
def test_snap_returns_valid_shapes_and_is_idempotent(tangles, scale):
    snapped = tracing.snap(shapes_to_batch(tangles), scale)
    for source, result in zip(tangles, batch_to_shapes(snapped)):
        assert slow.is_valid(result), source
        assert all(
            value * scale % 1 == 0
            for point in slow.get_points(result)
            for value in point
        )
        assert all(
            slow.distance_to_rings(source, point) * scale < 1.42
            for point in slow.get_points(result)
        )
    assert batch_to_shapes(tracing.snap(snapped, scale)) == batch_to_shapes(snapped)


def merge_partial_unions(unions, group_ids, n_groups):
    merged = dissolve.merge_at_seams(
        dissolve.shapes_to_unions(unions), group_ids, n_groups
    )
    return wkb.decode(dissolve.unions_to_shapes(merged).field("geom"))[0]


def test_single_and_two_stage_merges_return_union(tangles):
    regions = tracing.to_oriented_regions(shapes_to_batch(tangles[:400]))
    indices = np.arange(400)
    single_stage = tracing.merge(regions, indices // 4, 100)
    two_stage = merge_partial_unions(
        tracing.merge(regions, indices // 2, 200), indices[:200] // 2, 100
    )
    for group, unions in enumerate(
        zip(batch_to_shapes(single_stage), batch_to_shapes(two_stage))
    ):
        sources = tangles[4 * group : 4 * group + 4]
        for union in unions:
            assert slow.is_valid(union), sources
            assert slow.measured_area(union) == pytest.approx(
                slow.area_where(any, *sources), abs=1e-4
            )


@pytest.mark.parametrize("crowded_box", [0, 1_000])
def test_two_stage_merge_matches_single_stage_for_regions_with_holes(
    monkeypatch, crowded_box
):
    def normalize_polygons(batch):
        return [
            {frozenset(map(frozenset, polygon)) for polygon in shape}
            for shape in batch_to_shapes(batch)
        ]

    monkeypatch.setattr(dissolve, "CROWDED_BOX", crowded_box)
    monkeypatch.setattr(tracing, "BYTES_AT_ONCE", 50_000)
    rng = np.random.default_rng(0)
    group_ids, x, y = np.nonzero(
        rng.random((30, 40, 40)) < np.linspace(0.5, 0.9, 30)[:, None, None]
    )
    # Partition the cells into diagonal stripes, with a few cells of stripe 0 scattered inside the others.
    stripe_ids = np.where(rng.random(len(x)) < 0.01, 0, (x + y) // 20)
    cells = tracing.to_oriented_regions(
        shapes_to_batch(
            [[[square(*corner, 1)]] for corner in zip(x.tolist(), y.tolist())]
        )
    )
    two_stage = merge_partial_unions(
        tracing.merge(cells, 4 * group_ids + stripe_ids, 120), np.arange(120) // 4, 30
    )
    assert normalize_polygons(two_stage) == normalize_polygons(
        tracing.merge(cells, group_ids, 30)
    )


def test_two_stage_merge_leaves_no_gap_when_both_sides_perturb_shared_edge():
    rng, shapes = random.Random(0), []
    for _ in range(50):
        edge_end = rng.randint(200, 300), rng.randint(200, 300)
        for apex, edge_fraction in (((300, 0), 0.3), ((0, 300), 0.6)):
            patch = square(
                round(edge_fraction * edge_end[0]) - 5,
                round(edge_fraction * edge_end[1]) - 5,
                10,
            )
            shapes += [[[ring(0, 0, *apex, *edge_end)]], [[patch]]]
    partial_unions = tracing.merge(
        tracing.to_oriented_regions(shapes_to_batch(shapes)), np.arange(200) // 2, 100
    )
    assert (
        merge_partial_unions(partial_unions, np.arange(100) // 2, 50).total(1).tolist()
        == [1] * 50
    )


def test_clip_returns_intersection_with_bbox(tangles):
    bbox = [np.full(len(tangles), bound) for bound in (1.0, 0.5, 2.5, 2.0)]
    for source, clipped in zip(
        tangles,
        batch_to_shapes(
            tracing.snap(clipping.clip(shapes_to_batch(tangles), bbox), 1e7)
        ),
    ):
        expected = slow.area_where(all, source, [[square(1, 0.5, 1.5)]])
        assert slow.measured_area(clipped) == pytest.approx(expected, abs=1e-5)


def test_subdivide_preserves_area(blobs):
    regions = tracing.to_oriented_regions(shapes_to_batch(blobs))
    pieces, source_indices = clipping.subdivide(
        regions, max_points=16, widths=(0.001, 50)
    )
    xmin, ymin, xmax, ymax = pieces.bounds()
    assert (
        np.maximum(xmax - xmin, ymax - ymin)
        <= np.where(pieces.total(pieces.ring_size) <= 16, 50, 0.001)
    ).all()
    assert np.bincount(
        source_indices, pieces.total(pieces.ring_areas())
    ) == pytest.approx(regions.areas())


VALID_WKB_VALUES = [
    slow.to_wkb(shape, multi, order)
    for shape in (
        [],
        [[square(0, 0)]],
        [[square(0, 0, 4), square(1, 1)]],
        [[square(0, 0)], [], [square(2, 2)]],
    )
    for multi in (False, True)
    for order in "<>"
]


@st.composite
def damaged_values(draw):
    """Generate synthetic corrupt WKB by replacing, inserting or removing bytes in valid values."""
    value = bytearray(draw(st.sampled_from(VALID_WKB_VALUES)))
    offset = draw(st.integers(0, len(value)))
    value[offset : offset + draw(st.sampled_from([0, 1, 8, 500]))] = draw(
        st.binary(max_size=1) | st.just(b"\xff" * 8)
    )
    return bytes(value)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(damaged_values() | st.none(), min_size=1, max_size=12))
def test_decode_accepts_same_values_as_reference_parser(values):
    shapes, faults = wkb.decode(pa.array([b"skipped", *values], pa.binary())[1:])
    reencoded = wkb.encode(shapes, faults != wkb.READABLE).to_pylist()
    assert list(map(slow.from_wkb, reencoded)) == list(map(slow.from_wkb, values))


def test_decode_reports_fault_code():
    # Synthetic test data: these values are deliberately corrupted.
    valid_wkb = slow.to_wkb([[square(0, 0)]])
    expected_faults = {
        valid_wkb: wkb.READABLE,
        None: wkb.MISSING,
        valid_wkb[:-1]: wkb.CUT_SHORT,
        valid_wkb + b"\0": wkb.TRAILING_BYTES,
        b"\2" + valid_wkb[1:]: wkb.WRONG_TYPE,
        slow.to_wkb([[ring(0, 0, 1, 1)]]): wkb.SHORT_RING,
        slow.to_wkb([[square(0, 0)[:-1]]]): wkb.OPEN_RING,
        slow.to_wkb([[ring(0, 0, 1, np.inf, 1, 1)]]): wkb.NOT_FINITE,
    }
    assert wkb.decode(pa.array(list(expected_faults)))[1].tolist() == list(
        expected_faults.values()
    )


def test_decode_supports_mixed_byte_order_in_multipolygon():
    members = slow.to_wkb([[square(0, 0)]], order=">") + slow.to_wkb([[square(2, 2)]])
    shapes, _ = wkb.decode(pa.array([struct.pack("<BII", 1, 6, 2) + members]))
    assert batch_to_shapes(shapes) == [[[square(0, 0)], [square(2, 2)]]]


def test_orientation_is_exact_for_nearly_collinear_points():
    x = 0.5 + np.arange(40) * 2.0**-53
    points = (x[:, None] + 1j * x).ravel()
    signs = orientation(
        points, np.full(len(points), 12 + 12j), np.full(len(points), 24 + 24j)
    )
    assert signs.tolist() == np.sign(points.imag - points.real).tolist()


def test_connected_components_of_shuffled_chain():
    chain = np.random.default_rng(0).permutation(1_000)
    edges = np.delete(np.arange(999), 499)
    roots = components(chain[edges], chain[edges + 1], 1_001)
    assert set(roots[chain[:500]]) == {chain[:500].min()} and set(
        roots[chain[500:]]
    ) == {chain[500:].min()}
    assert roots[1_000] == 1_000


@settings(deadline=None, database=None)
@given(st.floats(0, 1_300_000), st.floats(6_000_000, 7_200_000))
def test_projection_matches_iterative_reference_and_round_trips(x, y):
    assert lambert.to_degrees(x, y) == pytest.approx(slow.to_degrees(x, y), abs=1e-10)
    assert lambert.to_metres(*lambert.to_degrees(x, y)) == pytest.approx(
        (x, y), abs=1e-5
    )


def test_projection_origin():
    assert lambert.to_degrees(700_000.0, 6_600_000.0) == pytest.approx(
        (3, 46.5), abs=1e-10
    )
