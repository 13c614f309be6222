"""Test the per-geometry jobs against brute-force references."""

import json
import math
from itertools import pairwise

import pytest

from arpent.plans.outlines.jobs import DEFAULT_BBOX, viewport_parcels
from tests.support import geometry as slow
from tests.support import map_checks
from tests.support.tables import (
    assert_same_rows,
    grouped,
    rounded_hectares,
    read_parquet_rows,
)


def n_points(shape):
    return None if shape is None else len(slow.get_points(shape))


def total_area(rows):
    areas = [
        slow.measured_area(row["shape"]) for row in rows if row["shape"] is not None
    ]
    return float(sum(areas)) if areas else None


def rank_by_area(groups):
    return enumerate(
        sorted(
            groups,
            key=lambda k: (
                total_area(groups[k]) is None,
                -(total_area(groups[k]) or 0),
                k,
            ),
        ),
        1,
    )


def pair_shapes_with_results(tables, job, table):
    """Return (source, result) pairs for rows with a shape, asserting that other results are null except for the ID."""
    pairs = tables.paired(job, tables.rows(table))
    assert all(
        set(list(row.values())[1:]) == {None}
        for source, row in pairs
        if source["shape"] is None
    )
    return [(source, row) for source, row in pairs if source["shape"] is not None]


def test_decode_geometry(tables):
    expected = [
        (row["parcel_id"], i, j, k, slow.get_geometry_type(row["geom"]), x, y)
        for row in tables.readable("parcels")
        for i, polygon in enumerate(row["shape"], 1)
        for j, points in enumerate(polygon, 1)
        for k, (x, y) in enumerate(points, 1)
    ]
    assert sorted(
        tuple(row.values()) for row in tables.run("decode_geometry")
    ) == sorted(expected)

    report = read_parquet_rows(tables.output("decode_geometry") / "unreadable_outlines")
    unreadable = [
        row
        for row in tables.rows("parcels")
        if row["geom"] is not None and row["shape"] is None
    ]
    assert {row["parcel_id"] for row in report if row["reason"]} == {
        row["parcel_id"] for row in unreadable
    }


def test_measure_area(tables):
    for source, row in tables.paired("measure_area", tables.rows("land_cover")):
        measured = total_area([source])
        stored = source["area"]
        is_mismatch = (
            None
            if None in (measured, stored)
            else abs(measured - stored) > 1 + 0.01 * abs(measured)
        )
        assert (row["measured_m2"], row["stored_m2"], row["disagrees"]) == (
            pytest.approx(measured),
            stored,
            is_mismatch,
        )


def test_class_surface(tables):
    rows = [row for row in tables.rows("parcels") if row["culture_d1"] is not None]
    classes = grouped(rows, "culture_d1")
    expected = []
    for rank, key in rank_by_area(classes):
        area = total_area(classes[key])
        n = len(classes[key])
        expected.append(
            (key, area, area and area / total_area(rows), n, n / len(rows), rank)
        )
    assert_same_rows(tables.run("class_surface"), expected)


def test_chapter_surface(tables):
    entries_by_code = grouped(tables.rows("crop_dictionary"), "code_culture") | {
        None: []
    }
    joined_rows = [
        row | entry
        for row in tables.rows("parcels")
        for entry in entries_by_code[row["code_cultu"]] or [{}]
    ]
    chapters = grouped(joined_rows, lambda row: row.get("nom_chapitre") or "Non classé")
    areas = {
        name: total_area(rows) and total_area(rows) / 1e4
        for name, rows in chapters.items()
    }
    expected = [
        (name, len(chapters[name]), areas[name], rank)
        for rank, name in rank_by_area(chapters)
    ]
    assert_same_rows(tables.run("chapter_surface"), expected)


def test_geometry_validity(tables):
    def get_expected_status(row):
        if not row["shape"]:
            return (
                "missing"
                if row["geom"] is None
                else "unreadable" if row["shape"] is None else "empty"
            )
        return "valid" if slow.is_valid(row["shape"]) else "invalid"

    id_columns = {"parcels": "parcel_id", "land_cover": "polygon_id"}
    expected = [
        (layer, row[key], get_expected_status(row))
        for layer, key in id_columns.items()
        for row in tables.rows(layer)
    ]
    result = tables.run("geometry_validity")
    assert_same_rows(
        [(row["layer"], row["feature_id"], row["status"]) for row in result], expected
    )
    assert all(
        bool(row["reason"]) == (row["status"] in ("unreadable", "invalid"))
        for row in result
    )


def test_reproject_layer(tables):
    for source, row in pair_shapes_with_results(
        tables, "reproject_layer", "land_cover"
    ):
        expected = slow.moved(source["shape"], slow.to_degrees)
        result = slow.from_wkb(row["geom"])
        map_checks.assert_same_points(result, expected)
        assert (slow.get_geometry_type(row["geom"]), row["n_points"]) == (
            slow.get_geometry_type(source["geom"]),
            n_points(expected),
        )
        bbox = tuple(row[side] for side in ("west", "south", "east", "north"))
        assert bbox == (slow.bounds(result) if result else (None,) * 4)


def test_repair_layer(tables):
    for source, row in pair_shapes_with_results(tables, "repair_layer", "land_cover"):
        result = slow.from_wkb(row["geom"])
        assert (
            row["was_valid"]
            == slow.is_valid(source["shape"])
            == (row["geom"] == source["geom"])
        )
        assert row["area_m2"] == pytest.approx(slow.measured_area(result))
        if not row["was_valid"]:
            assert slow.is_valid(result)
            assert slow.symmetric_difference_area(source["shape"], result) < 1e-4


def test_simplify_layer(tables):
    pairs = pair_shapes_with_results(tables, "simplify_layer", "land_cover")
    sources = [source["shape"] for source, _ in pairs]
    results = [slow.from_wkb(row["geom"]) for _, row in pairs]
    for (source_row, row), source, result in zip(pairs, sources, results):
        assert slow.get_geometry_type(row["geom"]) == slow.get_geometry_type(
            source_row["geom"]
        )
        assert list(map(len, result)) == list(map(len, source))
        assert all(
            slow.max_simplification_error(*rings) <= 10
            for rings in zip(slow.get_rings(source), slow.get_rings(result))
        )
        assert slow.is_valid(result) or not slow.is_valid(source)
        assert list(row.values())[2:] == [
            len(slow.get_rings(source)),
            n_points(source),
            n_points(result),
        ]
    map_checks.assert_within_point_budget(sources, results)


def test_snap_layer(tables):
    for source, row in pair_shapes_with_results(tables, "snap_layer", "parcels"):
        result = slow.from_wkb(row["geom"])
        map_checks.assert_snapped_to_grid(result)
        map_checks.assert_differs_only_near_rings(source["shape"], result, metres=2)
        assert (row["n_points_in"], row["n_points_out"]) == (
            n_points(source["shape"]),
            n_points(result),
        )
        rounded = slow.moved(
            source["shape"],
            lambda x, y: tuple(round(value, 5) for value in slow.to_degrees(x, y)),
        )
        if slow.get_undirected_segments(rounded) != slow.get_undirected_segments(
            result
        ) and slow.is_valid(rounded):
            assert slow.symmetric_difference_area(rounded, result) < 1e-15


def test_prepare_for_web(tables):
    pairs = tables.paired("prepare_for_web", tables.readable("land_cover"))
    sources = [source["shape"] for source, _ in pairs]
    results = [slow.from_wkb(row["geom"]) for _, row in pairs]
    map_checks.assert_map_ready(sources, results)
    assert [row["n_points_in"] for _, row in pairs] == list(map(n_points, sources))
    assert [row["n_points_out"] for _, row in pairs] == list(map(n_points, results))
    assert len({(source["geom"], row["geom"]) for source, row in pairs}) == len(
        {source["geom"] for source, _ in pairs}
    )


def test_geometry_json(tables):
    for source, row in tables.paired("geometry_json", tables.rows("parcels")):
        feature = json.loads(row["feature_json"])
        properties = {"k": row["k"], "s": row["s"]}
        geometry = feature.pop("geometry")
        assert feature == {"type": "Feature", "properties": properties}
        assert properties == {
            "k": source["code_cultu"],
            "s": rounded_hectares(source["area"]),
        }
        if source["shape"] is None:
            assert geometry is row["geometry_type"] is None
        else:
            assert (
                geometry["type"]
                == row["geometry_type"]
                == slow.get_geometry_type(source["geom"])
            )
            assert slow.from_geojson(geometry) == source["shape"]
            assert bool(geometry["coordinates"]) == bool(source["shape"])


def get_parcels_in_window(tables, viewport):
    parcels = [row for row in tables.rows("parcels") if row["shape"]]
    bboxes = [slow.bounds(slow.moved(row["shape"], slow.to_degrees)) for row in parcels]
    rows = [
        (row["parcel_id"], row["code_cultu"], row["nom_officiel"], *bbox)
        for row, bbox in zip(parcels, bboxes)
    ]
    return [row for row in rows if slow.boxes_intersect(row[3:], viewport)]


def test_viewport_parcels(tables):
    assert_same_rows(
        tables.run("viewport_parcels"), get_parcels_in_window(tables, DEFAULT_BBOX)
    )


def test_viewport_parcels_accepts_custom_bbox(spark, awkward):
    # Offset the bounds a few millimetres from the centimetre grid: on a vertex, floating-point differences
    # between the two projection formulas would determine the result.
    viewport = (
        *slow.to_degrees(655_300.004, 6_992_600.004),
        *slow.to_degrees(656_000.004, 6_992_900.004),
    )
    expected = get_parcels_in_window(awkward, viewport)
    assert 0 < len(expected) < 50
    assert_same_rows(
        viewport_parcels(spark, awkward.folder, viewport).collect(), expected
    )


def test_zone_extents(tables):
    def has_invalid_bbox(row):
        stored = list((row["bbox"] or {"": None}).values())
        actual = slow.bounds(row["shape"])
        return (
            None in stored
            or stored[0] > actual[0]
            or stored[1] > actual[1]
            or stored[2] < actual[2]
            or stored[3] < actual[3]
        )

    expected = []
    for name, rows in grouped(tables.rows("land_cover"), "nom_officiel").items():
        rows_with_shape = [row for row in rows if row["shape"]]
        bbox = (
            slow.bounds(
                [polygon for row in rows_with_shape for polygon in row["shape"]]
            )
            if rows_with_shape
            else (None,) * 4
        )
        expected.append(
            (
                name,
                len(rows_with_shape),
                *bbox,
                sum(map(has_invalid_bbox, rows_with_shape)),
            )
        )
    assert_same_rows(tables.run("zone_extents"), expected)


def test_duplicate_parcels(tables):
    expected = [
        (
            row["parcel_id"],
            min(r["parcel_id"] for r in rows),
            len(rows),
            len({r["code_cultu"] for r in rows}) > 1,
        )
        for segments, rows in grouped(
            tables.rows("parcels"),
            lambda row: slow.get_undirected_segments(row["shape"]),
        ).items()
        if segments and len(rows) > 1
        for row in rows
    ]
    assert_same_rows(tables.run("duplicate_parcels"), expected)


def test_web_export_loss_matches_exported_geometries(tables):
    def summarize_zone(name, pairs):
        sources = [source["shape"] for source, _ in pairs]
        results = [
            slow.moved(
                slow.from_geojson(json.loads(row["geometry_json"])), slow.to_metres
            )
            for _, row in pairs
        ]
        perimeter = sum(
            math.dist(*edge)
            for shape in sources
            for r in slow.get_rings(shape)
            for edge in pairwise(r)
        )
        before, after = (
            (sum(map(n_points, s)), float(sum(map(slow.measured_area, s))))
            for s in (sources, results)
        )
        return (
            name,
            len(pairs),
            *before,
            float(perimeter),
            *after,
            results.count([]) - sources.count([]),
        )

    zones = grouped(
        tables.paired("export_parcels", tables.readable("parcels")),
        lambda pair: pair[0]["nom_officiel"],
    )
    assert_same_rows(
        tables.run("web_export_loss"),
        [summarize_zone(*zone) for zone in zones.items()],
        tolerance=1e-4,
    )


def test_simplify_to_budget(tables):
    expected = []
    for name, rows in grouped(tables.readable("land_cover"), "nom_officiel").items():
        rings = [points for row in rows for points in slow.get_rings(row["shape"])]
        for tolerance in (10, 20, 40, 80, 160):
            n_points_out = sum(
                max(4, len(slow.douglas_peucker(points, tolerance))) for points in rings
            )
            if within_budget := 10 * n_points_out <= 3 * sum(map(len, rings)):
                break
        if name is not None:
            expected.append(
                (name, sum(map(len, rings)), tolerance, n_points_out, within_budget)
            )
    assert_same_rows(tables.run("simplify_to_budget"), expected)
