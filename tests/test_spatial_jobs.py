"""Tests for the spatial jobs, checked against brute-force reference implementations."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from arpent.catalog import get_sql_by_job
from arpent.functions import outlines
from arpent.kernels import tracing, wkb
from arpent.operators.dissolve import (
    unions_to_shapes,
    shapes_to_unions,
    dissolve,
    merge_at_seams,
)
from arpent.operators.gaps import enclosed_gaps
from arpent.operators.overlay import subdivide_regions
from arpent.plans.spatial import intersections, jobs
from tests.support import geometry as slow
from tests.support.tables import (
    InputTables,
    assert_same_rows,
    cover_group,
    create_df,
    grouped,
    session_settings,
    write_tables,
)


def build_bbox_lookup(rows):
    """Return a function that finds the rows whose bounding box intersects a given box."""
    rows = [row for row in rows if row["shape"]]
    xmin, ymin, xmax, ymax = (
        np.array([slow.bounds(row["shape"]) for row in rows]).reshape(-1, 4).T
    )

    def lookup(bbox):
        west, south, east, north = bbox
        return [
            rows[i]
            for i in np.flatnonzero(
                (xmin <= east) & (ymin <= north) & (xmax >= west) & (ymax >= south)
            )
        ]

    return lookup


def find_rows_containing(lookup, point):
    return [row for row in lookup(point * 2) if slow.contains(row["shape"], point)]


def sample_nearby_points(rows, count, reach):
    rng = random.Random(0)
    vertices = [point for row in rows for point in slow.get_points(row["shape"])]
    sampled = rng.choices(vertices, k=count) if vertices else []
    return [
        (x + rng.uniform(-reach, reach), y + rng.uniform(-reach, reach))
        for x, y in sampled
    ]


def build_adjacency(rows):
    ids_by_segment = defaultdict(set)
    neighbours = defaultdict(set)
    for row in rows:
        for segment in slow.get_undirected_segments(row["shape"]):
            ids_by_segment[segment].add(row["polygon_id"])
    for ids in ids_by_segment.values():
        for polygon_id in ids:
            neighbours[polygon_id] |= ids
    return neighbours


def iter_bfs_levels(start, neighbours):
    visited = frontier = {start}
    while frontier:
        yield frontier
        frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        visited = visited | frontier


def test_cover_at_parcel_centre(tables):
    lookup = build_bbox_lookup(tables.rows("land_cover"))
    expected = []
    for parcel in tables.rows("parcels"):
        bbox, hits = parcel["bbox"], []
        if bbox and None not in bbox.values():
            hits = find_rows_containing(
                lookup,
                ((bbox["xmin"] + bbox["xmax"]) / 2, (bbox["ymin"] + bbox["ymax"]) / 2),
            )
        first_hit = min(
            ((hit["polygon_id"], hit["cs24"], hit["us24"]) for hit in hits),
            default=(None,) * 3,
        )
        expected.append(
            (parcel["parcel_id"], parcel["code_cultu"], len(hits), *first_hit)
        )
    assert_same_rows(tables.run("cover_at_parcel_centre"), expected)


def test_parcel_cover_overlay(tables):
    lookup = build_bbox_lookup(tables.rows("land_cover"))
    overlaps = Counter()
    for parcel in tables.rows("parcels"):
        for cover in lookup(slow.bounds(parcel["shape"])) if parcel["shape"] else ():
            key = parcel["parcel_id"], cover_group(cover["cs24"]), parcel["code_cultu"]
            overlaps[key] += slow.area_where(all, parcel["shape"], cover["shape"])
    expected = [(*key, area) for key, area in overlaps.items() if area >= 1]
    assert_same_rows(tables.run("parcel_cover_overlay"), expected, tolerance=1e-4)


def test_parcel_overlaps(tables):
    lookup = build_bbox_lookup(tables.rows("parcels"))
    expected = []
    for a in tables.rows("parcels"):
        for b in lookup(slow.bounds(a["shape"])) if a["shape"] else ():
            if (
                a["parcel_id"] < b["parcel_id"]
                and (area := slow.area_where(all, a["shape"], b["shape"])) >= 1
            ):
                smaller_area = min(
                    slow.area_where(all, a["shape"]), slow.area_where(all, b["shape"])
                )
                expected.append(
                    (a["parcel_id"], b["parcel_id"], area, area / smaller_area)
                )
    assert_same_rows(tables.run("parcel_overlaps"), expected, tolerance=1e-4)


def distance_between(a, b):
    def straddles(edge, other):
        return slow.cross(*edge, other[0]) * slow.cross(*edge, other[1]) < 0

    def distance_to_shape(point, shape):
        return (
            0.0 if slow.contains(shape, point) else slow.distance_to_rings(shape, point)
        )

    if any(
        straddles(e, f) and straddles(f, e)
        for e in slow.get_edges(a)
        for f in slow.get_edges(b)
    ):
        return 0.0
    return min(
        distance_to_shape(point, other)
        for shape, other in ((a, b), (b, a))
        for point in slow.get_points(shape)
    )


def assert_nearest(result, parcels, targets):
    def nearest(shape):
        radius = 1
        while shape and any(target["shape"] for target in targets):
            bbox = np.add(slow.bounds(shape), [-radius, -radius, radius, radius])
            dists = {
                (row["polygon_id"], row["cs24"]): distance_between(shape, row["shape"])
                for row in lookup(bbox)
            }
            if (min_dist := min(dists.values(), default=radius)) < radius:
                return (
                    *min(key for key, dist in dists.items() if dist <= min_dist + 1e-6),
                    min_dist,
                )
            radius *= 2
        return None, None, None

    lookup = build_bbox_lookup(targets)
    assert_same_rows(
        result,
        [
            (row["parcel_id"], row["code_cultu"], *nearest(row["shape"]))
            for row in parcels
        ],
        1e-6,
    )


def test_nearest_cover(tables):
    targets = [
        row for row in tables.rows("land_cover") if cover_group(row["cs24"]) == "CS3"
    ]
    assert_nearest(tables.run("nearest_cover"), tables.rows("parcels"), targets)


def test_nearest_cover_handles_distant_parcels_containment_and_ties(spark, tmp_path):
    rng = random.Random(2)

    def make_random_squares(count, extent):
        return [
            [
                [
                    slow.square(
                        rng.randint(-extent, extent), rng.randint(-extent, extent), 40
                    )
                ]
            ]
            for _ in range(count)
        ]

    targets = [
        [[slow.square(50_000, 0, 900), slow.square(50_100, 100, 300)]],
        [[[(70_000, 0)] * 4]],
    ]
    targets += [
        [[slow.square(60_000 + offset, 0, 10)]] for offset in (20, -20)
    ] + make_random_squares(150, 9_000)
    square_specs = (50_200, 200, 9), (50_500, 500, 9), (60_000, 0, 10), (69_990, -9, 50)
    shapes = [[[slow.square(*spec)]] for spec in square_specs]
    shapes += make_random_squares(60, 9_000) + make_random_squares(5, 900_000)
    rows = {
        "parcels": [
            {"parcel_id": n, "geom": slow.to_wkb(shape)}
            for n, shape in enumerate(shapes)
        ],
        "land_cover": [
            {"polygon_id": n, "cs24": "CS3", "geom": slow.to_wkb(t)}
            for n, t in enumerate(targets * 2)
        ],
    }
    test_nearest_cover(InputTables(spark, write_tables(tmp_path, **rows), tmp_path))


def reference_gaps(shapes):
    """Find gaps by subtracting the union of all shapes from an enclosing frame and dropping the exterior polygon."""
    regions = tracing.to_oriented_regions(
        wkb.decode(pa.array(map(slow.to_wkb, shapes), pa.binary()))[0]
    )
    union = slow.from_wkb(
        wkb.encode(tracing.merge(regions, np.zeros(len(shapes), int), 1))[0].as_py()
    )
    framed = wkb.decode(
        pa.array(
            [slow.to_wkb([[slow.square(-1e7, -1e7, 2e7), *slow.get_rings(union)]])]
        )
    )[0]
    complement = slow.from_wkb(
        wkb.encode(tracing.to_oriented_regions(framed))[0].as_py()
    )
    return [
        [polygon] for polygon in complement if 1 <= slow.measured_area([polygon]) < 1e14
    ]


def assert_gaps(result, shapes):
    expected = sorted(
        reference_gaps(shapes), key=lambda gap: np.round(slow.bounds(gap), 3).tolist()
    )
    result = sorted(
        result, key=lambda row: np.round(list(row.values())[2:], 3).tolist()
    )
    for row, gap in zip(result, expected, strict=True):
        assert list(row.values())[1:] == pytest.approx(
            [slow.measured_area(gap), *slow.bounds(gap)], rel=0, abs=1e-3
        )
        assert (
            slow.is_valid(actual := slow.from_wkb(row["geom"]))
            and slow.symmetric_difference_area(actual, gap) < 1e-3
        )


def test_cover_gaps(tables):
    assert_gaps(
        tables.run("cover_gaps"),
        [row["shape"] for row in tables.readable("land_cover")],
    )


def test_enclosed_gaps_handles_multi_tile_gaps_empty_tiles_islands_and_touching_corners(
    spark, scattered
):
    rng = random.Random(3)
    shapes = [
        [[slow.square(10 * x, 10 * y, 10)]]
        for x in range(-8, 8)
        for y in range(-8, 8)
        if rng.random() < 0.55
    ]
    shapes += [
        [[slow.square(200, 0, 300), slow.ring(210, 10, 490, 20, 480, 290, 220, 270)]]
    ]
    shapes += [[[slow.square(300, 90, 30)]]]
    shapes += [
        [
            [
                slow.ring(
                    0,
                    600,
                    200,
                    600,
                    200,
                    800,
                    190,
                    800,
                    190,
                    610,
                    10,
                    610,
                    10,
                    790,
                    180,
                    800,
                    0,
                    800,
                )
            ]
        ]
    ]
    layer_df = create_df(
        spark, [(slow.to_wkb(shape),) for shape in shapes * 2], "geom binary"
    )
    result = enclosed_gaps(layer_df, 1.0, tile_side=32.0).toArrow().to_pylist()
    assert_gaps(result, shapes)
    assert len(result) > 10 and max(row["area_m2"] for row in result) == pytest.approx(
        71_550 - 900
    )


def test_crop_rotation(tables):
    by_year = defaultdict(list)
    links = defaultdict(list)
    valid_file_ids = {
        row["file_id"]
        for row in tables.sql(get_sql_by_job()["feature_file_bounds"]).to_pylist()
    }
    for file in tables.rows("feature_files"):
        for feature in (
            json.loads(file["geojson"])["features"]
            if file["file_id"] in valid_file_ids
            else ()
        ):
            geometry = isinstance(feature, dict) and feature.get("geometry") or {}
            if file["layer"] == "parcels" and geometry.get("type") in (
                "Polygon",
                "MultiPolygon",
            ):
                shape = slow.from_wkb(
                    slow.to_wkb(slow.moved(slow.from_geojson(geometry), slow.to_metres))
                )
                code = (feature.get("properties") or {}).get("k")
                by_year[file["campaign"]].append(
                    {"shape": shape, "k": code if isinstance(code, str) else None}
                )

    for year, features in by_year.items():
        lookup = build_bbox_lookup(by_year.get(year + 1, []))
        pairs = (
            (src, dst)
            for src in features
            if src["shape"]
            for dst in lookup(slow.bounds(src["shape"]))
        )
        for src, dst in pairs:
            if (area := slow.area_where(all, src["shape"], dst["shape"])) >= 1:
                links[year, src["k"], dst["k"]].append(area / 1e4)
    src_totals = {
        key[:2]: sum(
            sum(areas) for other, areas in links.items() if other[:2] == key[:2]
        )
        for key in links
    }
    expected = [
        (*key, len(areas), sum(areas), sum(areas) / src_totals[key[:2]])
        for key, areas in links.items()
    ]
    assert_same_rows(tables.run("crop_rotation"), expected, tolerance=1e-6)


def test_crop_rotation_counts_duplicates_and_skips_invalid_rings_and_nonconsecutive_years(
    spark, tmp_path
):
    def make_file(file_id, year, code, *rings):
        features = [
            {
                "properties": {"k": code},
                "geometry": {"type": "Polygon", "coordinates": [r]},
            }
            for r in rings
        ]
        geojson = json.dumps({"type": "FeatureCollection", "features": features})
        return {
            "file_id": file_id,
            "layer": "parcels",
            "campaign": year,
            "geojson": geojson,
        }

    plot = slow.square(3, 47, 0.002)
    shifted_plot = slow.square(3.001, 47, 0.002)
    files = [
        make_file(1, 2010, "A", plot, plot[:-1], plot[:2], []),
        make_file(2, 2010, "A", plot),
    ]
    files += [
        make_file(3, 2011, "B", plot, plot),
        make_file(4, 2011, None, shifted_plot),
        make_file(5, 2013, "C", plot),
    ]
    tables = InputTables(spark, write_tables(tmp_path, feature_files=files), tmp_path)
    test_crop_rotation(tables)
    assert {
        (row["to_code"], row["n_links"]) for row in tables.run("crop_rotation")
    } == {("B", 4), (None, 2)}


def assert_dissolved(result, tables):
    named_rows = [
        row for row in tables.readable("land_cover") if row["nom_officiel"] is not None
    ]
    groups = grouped(
        named_rows, lambda row: (row["nom_officiel"], cover_group(row["cs24"]))
    )
    assert_same_rows(
        [list(row.values())[:3] for row in result],
        [(*key, len(rows)) for key, rows in groups.items()],
    )
    for row in result:
        union, sources = (
            slow.from_wkb(row["geom"]),
            groups[row["commune"], row["cs_top"]],
        )
        shapes = {source["geom"]: source["shape"] for source in sources}.values()
        assert slow.is_valid(union)
        assert (
            slow.area_where(lambda inside: inside[0] != any(inside[1:]), union, *shapes)
            < 1e-3
        )
        assert row["area_m2"] == pytest.approx(slow.measured_area(union))


def test_dissolve_cover(tables):
    assert_dissolved(tables.run("dissolve_cover"), tables)


def test_dissolve_with_multiple_merge_levels(spark, awkward, scattered):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert_dissolved(
            jobs.dissolve_cover(spark, awkward.folder).toArrow().to_pylist(), awkward
        )


def test_dissolve_handles_many_near_duplicate_geometries(spark):
    # The squares' edges intersect 4 million times; their union is a diagonal band with two stepped sides.
    rows = [
        ("CS1", slow.to_wkb([[slow.square(step / 100, step / 100, 100)]]))
        for step in range(2_000)
    ]
    (union,) = dissolve(
        create_df(spark, rows, "group string, geom binary"), ["group"], []
    ).collect()
    assert (union.n_sources, union.area_m2) == (
        2_000,
        pytest.approx(100**2 + 1_999 * (100**2 - 99.99**2)),
    )


def test_merge_decodes_only_polygons_at_seams(monkeypatch):
    disjoint = [[slow.square(20 * n, 0, 10)] for n in range(1_000)]
    halves = [
        slow.to_wkb(disjoint[:500]),
        slow.to_wkb([[slow.square(9_985, 0, 10)], *disjoint[500:]]),
    ]
    unions = shapes_to_unions(wkb.decode(pa.array(halves))[0].oriented())
    decoded = []
    monkeypatch.setattr(
        wkb,
        "decode",
        lambda column, decode=wkb.decode: decoded.extend(column) or decode(column),
    )
    (result,) = unions_to_shapes(
        merge_at_seams(unions, np.zeros(2, int), 1)
    ).to_pylist()
    assert (len(decoded), len(slow.from_wkb(result["geom"])), result["area"]) == (
        2,
        1_000,
        pytest.approx(100_050),
    )


def merged(shapes, group_ids):
    unions = shapes_to_unions(
        wkb.decode(pa.array(map(slow.to_wkb, shapes), pa.binary()))[0].oriented()
    )
    return unions_to_shapes(
        merge_at_seams(unions, np.array(group_ids), max(group_ids) + 1)
    ).to_pylist()


@pytest.fixture
def points_traced(monkeypatch):
    """Record the number of points passed to each `tracing.merge` call in this process."""
    counts, merge = [], tracing.merge
    monkeypatch.setattr(
        tracing,
        "merge",
        lambda shapes, *args: counts.append(len(shapes.points)) or merge(shapes, *args),
    )
    return counts


def test_merge_skips_holes_away_from_seams(points_traced):
    # The two triangles have the same bounding box, and the patch fills one of their holes.
    hole_origins = [(20 * x, 20 * y) for x in range(1, 30) for y in range(1, x)]
    lower = [
        slow.ring(0, 0, 600, 0, 600, 600),
        *(slow.square(x, y, 5) for x, y in hole_origins),
    ]
    upper = [
        slow.ring(0, 0, 600, 600, 0, 600),
        *(slow.square(y, x, 5) for x, y in hole_origins),
    ]
    island = [slow.square(101, 21, 2)]
    patch = [slow.square(39, 19, 7)]
    (result,) = merged([[lower, island], [upper], [patch]], [0, 0, 0])
    assert sorted(map(len, slow.from_wkb(result["geom"]))) == [1, 2 * len(hole_origins)]
    assert result["area"] == 600**2 - 25 * (2 * len(hole_origins) - 1) + 4
    assert sum(points_traced) == 4 + 4 + 5 + 5


def test_merge_assigns_unaffected_holes_to_correct_nested_shell():
    outer = [slow.square(0, 0, 100), slow.square(20, 20, 60), slow.square(5, 5, 2)]
    inner = [slow.square(30, 30, 20), slow.square(32, 32, 2)]
    sources = [[outer, inner], [[slow.square(45, 45, 10)]]]
    union = slow.from_wkb(merged(sources, [0, 0])[0]["geom"])
    assert slow.is_valid(union) and sorted(map(len, union)) == [2, 3]
    assert (
        slow.area_where(lambda inside: inside[0] != any(inside[1:]), union, *sources)
        == 0
    )


def test_merge_chunk_size_does_not_grow_with_seam_count(points_traced):
    def measure_max_chunk_size(count):
        points_traced.clear()
        (result,) = merged(
            [[[slow.square(30 * n, y, 10)] for n in range(count)] for y in (0, 5)],
            [0, 0],
        )
        assert result["area"] == 150 * count
        return max(points_traced)

    assert measure_max_chunk_size(24_000) < 1.1 * measure_max_chunk_size(8_000)


def test_gap_search_chunk_size_does_not_grow_with_tile_count(
    monkeypatch, points_traced
):
    monkeypatch.setattr(
        outlines, "_udf", lambda func, return_type, *columns: func(*columns)
    )
    holes = [
        slow.square(10 * x + 2, 10 * y + 2, 5) for x in range(10) for y in range(10)
    ]
    union = slow.to_wkb([[slow.square(0, 0, 100), *holes]])

    def measure_max_chunk_size(count):
        points_traced.clear()
        widths = [1 + n % 7 for n in range(count)]
        boxes = [(0.0, 0.0, 10.0 * width, 100.0) for width in (*widths, 1)]
        uncovered = outlines.subtract_from_box(
            pa.array([union] * count + [None]), list(map(pa.array, zip(*boxes)))
        )
        assert uncovered.value_lengths().to_pylist() == [
            10 * width for width in widths
        ] + [1]
        return max(points_traced)

    assert measure_max_chunk_size(450) < 1.1 * measure_max_chunk_size(150)


def test_subdivide_geometry_is_independent_of_chunk_size(monkeypatch):
    monkeypatch.setattr(
        outlines, "_udf", lambda func, return_type, *columns: func(*columns)
    )
    column = pa.array(
        [
            None,
            b"",
            *(slow.to_wkb([[slow.square(0, 0, side)]]) for side in range(1, 40)),
            None,
        ]
    )
    expected = outlines.subdivide_geometry(column, 10)
    monkeypatch.setattr(tracing, "BYTES_AT_ONCE", 50)
    assert outlines.subdivide_geometry(column, 10) == expected


def test_parcel_overlaps_balances_duplicate_geometry_pairs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(intersections, "PAIRS_PER_TASK", 500_000)
    df = (
        spark.range(3_000)
        .toDF("parcel_id")
        .withColumn("geom", lit(slow.to_wkb([[slow.square(0, 0, 9)]])))
    )
    pair_counts = [
        n
        for _, n in intersections.parcel_overlaps(df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(pair_counts) == 3_000 * 2_999 // 2
        and max(pair_counts) < sum(pair_counts) / 6
    )


def test_outlier_vertex_does_not_inflate_grid_coverage(spark):
    spike = slow.ring(650_000, 7_000_000, 0, 0, 650_100, 7_000_000)
    pieces_df = subdivide_regions(
        create_df(spark, [(slow.to_wkb([[spike]]),)], "geom binary")
    )
    assert (
        pieces_df.selectExpr("sum((xmax - xmin) * (ymax - ymin))").first()[0]
        < 650_000 * 7_000_000 / 1_000
    )


def test_cover_patches(tables):
    expected = []
    for group, rows in grouped(
        tables.readable("land_cover"), lambda row: cover_group(row["cs24"])
    ).items():
        neighbours = build_adjacency(rows)
        areas = {row["polygon_id"]: row["area"] or 0 for row in rows}
        while group and areas:
            patch = set().union(*iter_bfs_levels(next(iter(areas)), neighbours))
            hectares = sum(map(areas.pop, patch)) / 1e4
            expected += [
                (polygon_id, group, min(patch), len(patch), hectares)
                for polygon_id in patch
            ]
    assert_same_rows(tables.run("cover_patches"), expected)


def test_fill_missing_zone(tables):
    neighbours = build_adjacency(tables.rows("land_cover"))
    names = {
        row["polygon_id"]: row["nom_officiel"] for row in tables.rows("land_cover")
    }

    def nearest(start):
        for hops, frontier in enumerate(iter_bfs_levels(start, neighbours)):
            if candidates := {names[polygon_id] for polygon_id in frontier} - {None}:
                return min(candidates), hops
        return None, None

    assert_same_rows(
        tables.run("fill_missing_zone"),
        [(n, *nearest(n)) for n, name in names.items() if name is None],
    )


def test_simplify_shared_borders_creates_no_gaps_or_overlaps(tables):
    pairs = tables.paired("simplify_shared_borders", tables.readable("land_cover"))
    results = [
        row | {"shape": slow.from_wkb(row["geom"]), "source": source}
        for source, row in pairs
    ]
    for row in results:
        assert slow.is_valid(row["shape"])
        assert row["n_points_in"] == len(slow.get_points(row["source"]["shape"]))
        assert row["n_points_out"] == len(slow.get_points(row["shape"]))
    assert sum(row["n_points_out"] for row in results) < 0.8 * sum(
        row["n_points_in"] for row in results
    )

    # Duplicate geometries are simplified identically, so check only one of each.
    unique_results = {
        slow.get_undirected_segments(row["source"]["shape"]): row for row in results
    }.values()
    sources = {row["polygon_id"]: row["source"] for row in unique_results}
    before = build_bbox_lookup(sources.values())
    after = build_bbox_lookup(unique_results)
    for pt in sample_nearby_points(sources.values(), count=10 * len(sources), reach=15):
        old_ids, new_ids = (
            {row["polygon_id"] for row in find_rows_containing(lookup, pt)}
            for lookup in (before, after)
        )
        assert len(old_ids) == len(new_ids)
        assert all(
            slow.distance_to_rings(sources[changed_id]["shape"], pt) <= 10
            for changed_id in old_ids ^ new_ids
        )
