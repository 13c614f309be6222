"""Tests for export output and behavior on reruns, interruptions and validation failures."""

import json
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from arpent.operators import joins
from arpent.operators.tiles import SUBDIVISION_FACTOR, cut_into_tiles, grid_size
from arpent.plans.exports import by_zone, jobs, site
from arpent.plans.vocabulary import CHAPTER_ALIASES, DEFAULT_COMMUNE
from arpent.sources import documents
from arpent.sources.map_files import read_zone
from arpent.sources.tables import SchemaError
from tests.support import geometry as slow
from tests.support import map_checks
from tests.support.awkward import SHEETS, field
from tests.support.executions import executed_plans
from tests.support.tables import (
    InputTables,
    assert_same_rows,
    apply_updates,
    file_slug,
    create_df,
    grouped,
    read_json,
    rounded_hectares,
    session_settings,
    read_parquet_rows,
    write_rows,
    write_tables,
)
from tests.support.xlsx import workbook

PARCEL_CODES = {"k": "code_cultu"}
COVER_CODES = {"k": "cs24", "u": "us24"}


def expected_properties(row, codes=PARCEL_CODES):
    return {key: row[column] for key, column in codes.items()} | {
        "s": rounded_hectares(row["area"])
    }


def expected_exported_zones(rows):
    zones = grouped([row for row in rows if row["shape"] is not None], "nom_officiel")
    zones.pop(None, None)
    slug_counts = Counter(map(file_slug, zones))
    return {
        name: rows for name, rows in zones.items() if slug_counts[file_slug(name)] == 1
    }


def assert_zone_files_match(folder, zones, id_column="parcel_id", codes=PARCEL_CODES):
    index = {name: file_slug(name) for name in zones}
    assert read_json(folder / "index.json") == index
    files = {f"{slug}.geojson" for slug in index.values()}
    assert {file.name for file in folder.iterdir()} == files | {
        "index.json",
        "versions.json",
    }

    sources = [
        row
        for rows in zones.values()
        for row in sorted(rows, key=lambda row: row[id_column])
    ]
    features = [
        feature
        for slug in index.values()
        for feature in read_json(folder / f"{slug}.geojson")["features"]
    ]
    assert [feature["properties"] for feature in features] == [
        expected_properties(row, codes) for row in sources
    ]
    map_checks.assert_map_ready(
        [row["shape"] for row in sources],
        [slow.from_geojson(f["geometry"]) for f in features],
    )


def read_folder_contents(folder):
    return {file.name: file.read_bytes() for file in folder.iterdir()}


def make_parcels(*names):
    rng = random.Random(0)
    return [
        {"parcel_id": n, "nom_officiel": name, "area": 1e4, "geom": field(rng)}
        for n, name in enumerate(names)
    ]


def fail(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def repeated(spark, awkward, tmp_path_factory):
    """Return the edge-case tables with every third row duplicated."""
    rows = {
        name: awkward.rows(name) + awkward.rows(name)[::3]
        for name in ("parcels", "land_cover", "crop_dictionary")
    }
    return InputTables(
        spark,
        write_tables(tmp_path_factory.mktemp("repeated"), **rows),
        tmp_path_factory.mktemp("out"),
    )


def test_export_parcels(tables):
    pairs = tables.paired("export_parcels", tables.readable("parcels"))
    geometries = [json.loads(row["geometry_json"]) for _, row in pairs]
    assert [{"k": row["k"], "s": row["s"]} for _, row in pairs] == [
        expected_properties(source) for source, _ in pairs
    ]
    map_checks.assert_map_ready(
        [source["shape"] for source, _ in pairs],
        list(map(slow.from_geojson, geometries)),
    )

    written = read_json(tables.output("export_parcels") / "parcelles-full.geojson")
    expected = [
        {
            "type": "Feature",
            "properties": expected_properties(source),
            "geometry": geometry,
        }
        for (source, _), geometry in zip(pairs, geometries)
    ]
    assert written["type"] == "FeatureCollection"
    assert sorted(map(json.dumps, written["features"])) == sorted(
        map(json.dumps, expected)
    )


@pytest.mark.parametrize(
    ("job", "table", "folder", "id_column", "codes"),
    [
        ("export_parcels_by_zone", "parcels", "communes", "parcel_id", PARCEL_CODES),
        (
            "export_cover_by_zone",
            "land_cover",
            "communes-ocs",
            "polygon_id",
            COVER_CODES,
        ),
    ],
)
def test_export_by_zone(tables, job, table, folder, id_column, codes):
    exported_zones = expected_exported_zones(tables.rows(table))
    expected = []
    for name, rows in grouped(tables.readable(table), "nom_officiel").items():
        status = (
            "no_name"
            if name is None
            else "written" if name in exported_zones else "collision"
        )
        hectares = sum(rounded_hectares(row["area"] or 0) for row in rows)
        expected.append(
            (
                name,
                None if name is None else file_slug(name),
                status,
                len(rows),
                hectares,
            )
        )
    assert_same_rows(tables.run(job), expected)
    assert_zone_files_match(
        tables.output(job) / folder, exported_zones, id_column, codes
    )

    output_rows = sum(
        exported_zones.values(),
        read_parquet_rows(tables.output(job) / "_quarantine" / folder),
    )
    rows_with_geom = [row for row in tables.rows(table) if row["geom"] is not None]
    assert sorted(row[id_column] for row in output_rows) == sorted(
        row[id_column] for row in rows_with_geom
    )


def test_export_is_independent_of_partitioning(spark, awkward, scattered, tmp_path):
    jobs.export_cover_by_zone(spark, awkward.folder, str(tmp_path))
    zones = expected_exported_zones(awkward.rows("land_cover"))
    assert_zone_files_match(tmp_path / "communes-ocs", zones, "polygon_id", COVER_CODES)


def test_read_zone_looks_up_file_in_index(spark, awkward):
    folder = str(awkward.output("export_parcels_by_zone") / "communes")
    expected = [
        expected_properties(row)
        for row in expected_exported_zones(awkward.rows("parcels"))["Nœux"]
    ]
    assert [
        row.asDict()
        for row in read_zone(spark, folder, "Nœux").select("k", "s").collect()
    ] == expected
    assert read_zone(spark, folder, "Nowhere").isEmpty()


def test_exported_zone_parcels(tables):
    exported = expected_exported_zones(tables.rows("parcels")).get(DEFAULT_COMMUNE, [])
    result = sorted(tables.run("exported_zone_parcels"), key=lambda row: row["pos"])
    areas = [-1 if row["surface_ha"] is None else row["surface_ha"] for row in result]
    assert [row["pos"] for row in result] == list(range(1, len(exported) + 1))
    assert areas == sorted(areas, reverse=True)
    actual_counts = Counter((row["code_cultu"], row["surface_ha"]) for row in result)
    assert actual_counts == Counter(
        tuple(expected_properties(row).values()) for row in exported
    )

    entries = {
        e["code_culture"]: e
        for e in sorted(tables.rows("crop_dictionary"), key=lambda e: e["sheet_row"])
    }
    for row in result:
        entry = {} if row["code_cultu"] is None else entries.get(row["code_cultu"], {})
        chapter = entry.get("nom_chapitre") or "Autres"
        label = CHAPTER_ALIASES.get(
            chapter, chapter if len(chapter) <= 32 else f"{chapter[:30]}…"
        )
        assert (row["nom_culture"], row["chapitre"]) == (
            entry.get("nom_culture") or row["code_cultu"],
            label,
        )


def test_export_replaces_previous_output_unless_validation_fails(spark, tmp_path):
    def export(*names):
        data = write_tables(tmp_path / "data", parcels=make_parcels(*names))
        jobs.export_parcels_by_zone(
            spark, str(data), str(tmp_path / "site web"), strict=True
        )

    export("Arras", "Lens")
    export("Lens")
    with pytest.raises(by_zone.UnwritableZoneError, match="collision"):
        export("Évin", "Evin")
    assert set(read_folder_contents(tmp_path / "site web/communes")) == {
        "lens.geojson",
        "index.json",
        "versions.json",
    }
    assert list(tmp_path.glob("site web/_retired/*/communes/arras.geojson"))


def test_export_refresh(tables):
    def get_exported_values(rows):
        return {
            (row["parcel_id"], row["code_cultu"], row["area"], row["geom"])
            for row in rows
        }

    old = expected_exported_zones(tables.rows("parcels"))
    new = expected_exported_zones(
        apply_updates(tables.rows("parcels"), tables.rows("parcel_updates"))
    )
    expected = []
    for name in old | new:
        before = get_exported_values(old.get(name, []))
        after = get_exported_values(new.get(name, []))
        action = (
            "added"
            if not before
            else "removed" if not after else "kept" if before == after else "rewritten"
        )
        expected.append((name, file_slug(name), action, len(before), len(after)))
    assert_same_rows(tables.run("export_refresh"), expected)
    assert_zone_files_match(tables.output("export_refresh") / "communes", new)


def test_interrupted_refresh_recovers_without_rewriting_unchanged_files(
    spark, tmp_path, monkeypatch
):
    def refresh(*names):
        data = write_tables(tmp_path / "data", parcels=make_parcels(*names))
        return {
            row.commune: row.action
            for row in jobs.export_refresh(spark, str(data), str(tmp_path)).collect()
        }

    folder = tmp_path / "communes"
    assert refresh("Arras", "Lens") == {"Arras": "kept", "Lens": "kept"}
    original_contents = read_folder_contents(folder)
    original_mtime = (folder / "arras.geojson").stat().st_mtime_ns

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(by_zone, "retire_documents", fail)
        refresh("Arras", "Lens", "Lens", "Calais")
    assert refresh("Arras", "Lens") == {
        "Arras": "kept",
        "Lens": "rewritten",
        "Calais": "removed",
    }
    assert read_folder_contents(folder) == original_contents
    assert (folder / "arras.geojson").stat().st_mtime_ns == original_mtime


def test_retry_of_interrupted_refresh_reports_new_commune_as_added(
    spark, tmp_path, monkeypatch
):
    jobs.export_refresh(
        spark,
        str(write_tables(tmp_path / "data", parcels=make_parcels("Arras"))),
        str(tmp_path),
    )
    data = str(write_tables(tmp_path / "data", parcels=make_parcels("Arras", "Lens")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(by_zone, "retire_documents", fail)
        jobs.export_refresh(spark, data, str(tmp_path))
    expected = [("Arras", "arras", "kept", 1, 1), ("Lens", "lens", "added", 0, 1)]
    assert_same_rows(
        jobs.export_refresh(spark, data, str(tmp_path)).collect(), expected
    )


def test_overlong_filename_does_not_block_other_zones(spark, tmp_path):
    names = "a" * 247, "b" * 260
    data = str(write_tables(tmp_path / "data", parcels=make_parcels(*names)))
    report_df = jobs.export_parcels_by_zone(spark, data, str(tmp_path)).select(
        "commune", "status"
    )
    assert dict(report_df.collect()) == dict(zip(names, ("written", "name_too_long")))
    assert [
        row["reason"] for row in read_parquet_rows(tmp_path / "_quarantine/communes")
    ] == ["name_too_long"]
    with pytest.raises(by_zone.UnwritableZoneError, match=names[1]):
        jobs.export_parcels_by_zone(spark, data, str(tmp_path), strict=True)


@pytest.mark.parametrize(
    "job", [jobs.export_parcels, jobs.export_parcels_by_zone, jobs.vector_tile_export]
)
def test_failed_export_does_not_publish_quarantine(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(documents, "splice", fail)
    with pytest.raises(InterruptedError):
        job(
            spark,
            str(write_tables(tmp_path / "data", parcels=make_parcels("Arras"))),
            str(tmp_path / "site"),
        )
    assert not list(tmp_path.glob("site/_quarantine/*"))


@pytest.mark.parametrize(
    ("job", "n_layers"), [(jobs.export_cover_by_zone, 1), (jobs.site_build, 2)]
)
def test_geometries_are_scanned_once_per_layer(spark, awkward, tmp_path, job, n_layers):
    with executed_plans(spark) as plans:
        job(spark, awkward.folder, str(tmp_path)).collect()
    geom_scan_pattern = (
        r"Location: .*(parcels|land_cover)\.parquet.*\n(.+\n)?ReadSchema: .*geom"
    )
    assert (
        sum(bool(re.search(geom_scan_pattern, plan.text)) for plan in plans) == n_layers
    )


def test_sliver_clipping_cost_is_proportional_to_tile_count(spark):
    sliver = slow.to_wkb(
        [[slow.ring(400_000, 6_300_000, 1_000_000, 6_900_000, 400_000, 6_300_900)]]
    )
    with executed_plans(spark) as plans:
        tiles = cut_into_tiles(
            create_df(spark, [(sliver,)], "geom binary"), [14]
        ).collect()
    parts = (slow.from_geojson(json.loads(tile.geometry_json)) for tile in tiles)
    assert len({(tile.tile_x, tile.tile_y) for tile in tiles}) == len(tiles) > 700
    lonlat_shape = slow.moved(slow.from_wkb(sliver), slow.to_degrees)
    assert sum(map(slow.measured_area, parts)) == pytest.approx(
        slow.measured_area(lonlat_shape), rel=0.002
    )
    assert (
        len(tiles)
        < sum(plan.rows["ArrowEvalPython"] for plan in plans)
        < 2 * SUBDIVISION_FACTOR * len(tiles)
    )


def test_zone_feature_collections(tables):
    assert_paginated(tables.run("zone_feature_collections"), tables, 1000)


def test_pagination_continues_across_partitions(spark, awkward, scattered):
    assert_paginated(
        jobs.zone_feature_collections(spark, awkward.folder, page_size=4)
        .toArrow()
        .to_pylist(),
        awkward,
        4,
    )


@pytest.mark.parametrize("max_broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_pagination_with_null_duplicate_and_corrupt_rows(
    spark, tmp_path, scattered, monkeypatch, max_broadcast_rows
):
    ids = {
        "full": [2, 1],
        "repeats": [5, 4, 4, 3, 5],
        "no ids": [6, None, None, None],
        "damaged": [7],
        None: [8],
    }
    rows = [
        make_parcels(name)[0] | {"parcel_id": id_}
        for name, parcel_ids in ids.items()
        for id_ in parcel_ids
    ]
    # The corrupt geometry is synthetic test data.
    rows += [
        row | {"geom": geom}
        for row in make_parcels("damaged", "lost")
        for geom in (None, b"broken")
    ]
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    pages = jobs.zone_feature_collections(
        spark, str(write_tables(tmp_path, parcels=rows)), page_size=2
    ).collect()
    expected = [
        ("full", 1, 2, 1, 2),
        ("repeats", 1, 2, 3, 4),
        ("repeats", 2, 2, 4, 5),
        ("repeats", 3, 1, 5, 5),
        ("no ids", 1, 2, None, None),
        ("no ids", 2, 2, 6, 6),
        ("damaged", 1, 1, 7, 7),
    ]
    assert_same_rows([page[:5] for page in pages], expected)
    assert all(
        len(json.loads(page.collection_json)["features"]) == page.n_features
        for page in pages
    )


def test_shuffles_geometries_once_for_small_communes_and_twice_for_large(
    spark, tmp_path, monkeypatch
):
    small = [f"Hameau {number % 5}" for number in range(500)]
    large = ["Arras"] * 300
    data = str(write_tables(tmp_path, parcels=make_parcels(*small, *large)))
    monkeypatch.setattr("arpent.operators.pages.FEATURES_PER_TASK", 300)
    with executed_plans(spark) as plans:
        pages_df = jobs.zone_feature_collections(spark, data, page_size=100)
        assert [page.n_features for page in pages_df.collect()] == [100] * 8
    # Allow for a few count rows shuffled in addition to the geometries.
    assert (
        0
        <= sum(plan.rows["Exchange"] for plan in plans) - len(small) - 2 * len(large)
        < 50
    )
    assert pages_df.rdd.getNumPartitions() == 3


def assert_paginated(result, tables, page_size):
    zones = grouped(
        sorted(tables.readable("parcels"), key=lambda row: row["parcel_id"]),
        "nom_officiel",
    )
    zones.pop(None, None)
    pages = {
        (name, page_no): rows[start : start + page_size]
        for name, rows in zones.items()
        for page_no, start in enumerate(range(0, len(rows), page_size), 1)
    }
    expected = [
        (*key, len(rows), rows[0]["parcel_id"], rows[-1]["parcel_id"])
        for key, rows in pages.items()
    ]
    assert_same_rows([list(page.values())[:5] for page in result], expected)
    for page in result:
        features = json.loads(page["collection_json"])["features"]
        for source, feature in zip(
            pages[page["commune"], page["page_no"]], features, strict=True
        ):
            assert feature["properties"] == expected_properties(source)
            assert feature["geometry"]["type"] == slow.get_geometry_type(source["geom"])
            lonlat_shape = slow.moved(source["shape"], slow.to_degrees)
            map_checks.assert_same_points(
                slow.from_geojson(feature["geometry"]), lonlat_shape
            )


def test_vector_tile_export_preserves_area_at_every_zoom(tables):
    def tile_to_lonlat(zoom, x, y):
        return x / 2**zoom * 360 - 180, math.degrees(
            math.atan(math.sinh(math.pi * (1 - 2 * y / 2**zoom)))
        )

    folder = tables.output("vector_tile_export") / "tiles"
    areas = Counter()
    tiles = grouped(
        tables.run("vector_tile_export"),
        lambda row: (row["zoom"], row["tile_x"], row["tile_y"]),
    )
    assert len(list(folder.rglob("*.geojson"))) == len(tiles)
    for (zoom, x, y), rows in tiles.items():
        features = read_json(
            folder
            / read_json(folder / "tiles.json")["tiles"][0].format(z=zoom, x=x, y=y)
        )["features"]
        (west, north), (east, south) = tile_to_lonlat(zoom, x, y), tile_to_lonlat(
            zoom, x + 1, y + 1
        )
        for row, feature in zip(
            sorted(rows, key=lambda row: row["parcel_id"]), features, strict=True
        ):
            shape = slow.from_geojson(feature["geometry"])
            map_checks.assert_snapped_to_grid(shape)
            xmin, ymin, xmax, ymax = slow.bounds(shape)
            assert max(
                west - xmin, south - ymin, xmax - east, ymax - north
            ) < 0.6 * grid_size(zoom)
            assert feature["properties"] == {"k": row["k"], "s": row["s"]}
            areas[zoom, row["parcel_id"]] += slow.measured_area(
                slow.moved(shape, slow.to_metres)
            )

    for source in tables.readable("parcels"):
        area = slow.area_where(all, source["shape"])
        perimeter = sum(math.dist(*edge) for edge in slow.get_edges(source["shape"]))
        for zoom in jobs.TILE_ZOOMS:
            assert abs(areas[zoom, source["parcel_id"]] - area) <= perimeter * 2 ** (
                15 - zoom
            )


def assert_cloud_optimized_layout(result, tables, folder, row_group_size):
    for layer, id_column, code in (
        ("parcels", "parcel_id", "code_cultu"),
        ("land_cover", "polygon_id", "cs24"),
    ):
        published = [
            row
            for row in tables.rows(layer)
            if row["geom"] is None or row["shape"] is not None
        ]
        boxes = [
            slow.bounds(row["shape"]) if row["shape"] else [None] * 4
            for row in published
        ]
        expected = [
            (r[id_column], r[code], r["nom_officiel"], r["area"], *box)
            for r, box in zip(published, boxes)
        ]
        rows = [row for row in result if row["layer"] == layer]
        assert_same_rows([list(row.values())[1:-1] for row in rows], expected)
        assert len(read_parquet_rows(folder / "_quarantine" / layer)) == len(
            tables.rows(layer)
        ) - len(rows)

        row_groups, group_boxes = [], []
        for file in map(pq.ParquetFile, (folder / layer).glob("*.parquet")):
            geom = json.loads(file.metadata.metadata[b"geo"])["columns"]["geom"]
            assert (geom["encoding"], geom["crs"]["id"]["code"]) == ("WKB", 2154)
            for group_index in range(file.num_row_groups):
                row_groups.append(
                    file.read_row_group(group_index).drop_columns("bbox").to_pylist()
                )
                chunks = file.metadata.row_group(group_index).to_dict()["columns"]
                stats = {
                    chunk["path_in_schema"]: chunk["statistics"] for chunk in chunks
                }
                group_boxes.append(
                    [
                        stats[".".join(path)][key[1:]]
                        for key, path in geom["covering"]["bbox"].items()
                    ]
                )

        sources, reported_groups = {row[id_column]: row for row in published}, grouped(
            rows, "group_no"
        ).values()
        assert all(
            row.items() <= sources[row[id_column]].items()
            for group in row_groups
            for row in group
        )
        assert {frozenset(row[id_column] for row in group) for group in row_groups} == {
            frozenset(row["feature_id"] for row in group) for group in reported_groups
        }
        assert (
            max(map(len, row_groups)) <= row_group_size
            and len(row_groups) <= 2 * len(rows) / row_group_size + 2
        )
        centers = np.unique(
            [np.add(box[:2], box[2:]) / 2 for box in boxes if box[0] is not None],
            axis=0,
        )[:, None]
        low, high = np.hsplit(np.array(group_boxes, float), 2)
        assert ((low <= centers) & (centers <= high)).all(axis=2).sum(
            axis=1
        ).mean() <= 4


def test_geoparquet_export(tables):
    folder = tables.output("geoparquet_export") / "geoparquet"
    assert_cloud_optimized_layout(
        tables.run("geoparquet_export"), tables, folder, 1_000
    )


def test_spatial_clustering_holds_with_many_row_groups(spark, sample_data, tmp_path):
    tables = InputTables(spark, sample_data / "sf0.01", tmp_path)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        result = (
            jobs.geoparquet_export(spark, tables.folder, str(tmp_path), group_rows=50)
            .toArrow()
            .to_pylist()
        )
    assert_cloud_optimized_layout(result, tables, tmp_path / "geoparquet", 50)


def test_site_build(tables):
    def count_rows(job):
        return len(tables.result(job))

    zones = [
        expected_exported_zones(tables.rows(table))
        for table in ("parcels", "land_cover")
    ]
    expected = [
        ("dico-culture", 1, len(tables.rows("crop_dictionary"))),
        ("stats-culture", 1, count_rows("crop_stats")),
        ("stats-cs", 1, count_rows("cover_stats")),
        ("stats-commune", 1, count_rows("zone_crop_profile")),
        ("stats-commune-ocs", 1, count_rows("zone_cover_profile")),
        ("parcelles-full", 1, len(tables.readable("parcels"))),
        *(
            (name, len(z), sum(map(len, z.values())))
            for name, z in zip(("communes", "communes-ocs"), zones)
        ),
    ]
    assert_same_rows(tables.run("site_build"), expected)
    dictionary = read_json(tables.output("site_build") / "dico-culture.json")
    keys = [
        [
            (entry[name] is None, entry[name])
            for name in ("num_chapitre", "code_culture")
        ]
        for entry in dictionary
    ]
    assert keys == sorted(keys)


def test_site_build_scans_each_layer_once_for_maps_and_once_for_statistics(
    spark, awkward, tmp_path
):
    def build_and_count_scans():
        with executed_plans(spark) as plans:
            jobs.site_build(spark, awkward.folder, str(tmp_path)).collect()
        layer_scan_pattern = r"Location: .*(parcels|land_cover)\.parquet"
        return Counter(
            layer
            for plan in plans
            for layer in set(re.findall(layer_scan_pattern, plan.text))
        )

    assert build_and_count_scans() == {"parcels": 2, "land_cover": 2}
    assert not build_and_count_scans()


@pytest.mark.parametrize(
    ("job", "file"),
    [
        ("crop_stats", "stats-culture.json"),
        ("cover_stats", "stats-cs.json"),
        ("zone_crop_profile", "stats-commune.json"),
        ("zone_cover_profile", "stats-commune-ocs.json"),
    ],
)
def test_site_statistics_match_standalone_jobs_with_nulls_and_duplicates(
    repeated, job, file
):
    def read_stats_rows(job_name):
        return [
            (i, *row, *row.values())
            for i, row in enumerate(read_json(repeated.output(job_name) / file))
        ]

    assert read_stats_rows(job)
    assert_same_rows(read_stats_rows("site_build"), read_stats_rows(job))


def test_site_build_rebuilds_only_incomplete_or_stale_outputs(
    spark, tmp_path, monkeypatch
):
    def build():
        return jobs.site_build(spark, str(data), str(out))

    def get_mtimes():
        return {(path.name, path.stat().st_mtime_ns) for path in out.glob("[!_]*")}

    data = write_tables(tmp_path / "data", parcels=make_parcels("Arras"))
    out = tmp_path / "site"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(site, "export_layer", fail)
        build()
    mtimes_before = get_mtimes()
    write_rows(
        data / "crop_dictionary.parquet",
        "crop_dictionary",
        [{"sheet_row": 2, "code_culture": "BLE"}],
    )
    assert sum(row.n_records for row in build().collect()) == 5
    rebuilt = {name for name, _ in get_mtimes() - mtimes_before}
    assert rebuilt == {
        "parcelles-full.geojson",
        "dico-culture.json",
        "stats-culture.json",
        "stats-commune.json",
    }


def test_site_build_accepts_xlsx_dictionary(spark, tmp_path):
    data = write_tables(
        tmp_path, parcels=[row | {"code_cultu": "BLE"} for row in make_parcels("Arras")]
    )
    (data / "codes.xlsx").write_bytes(workbook(SHEETS[1]))
    inputs = (
        str(data / name)
        for name in ("parcels.parquet", "land_cover.parquet", "codes.xlsx")
    )
    site.build_site(spark, *inputs, str(tmp_path / "site"))
    assert [
        crop["nom_culture"] for crop in read_json(tmp_path / "site/stats-culture.json")
    ] == ["Blé ancien"]


def test_site_build_validates_all_schemas_before_writing(spark, tmp_path):
    data = write_tables(tmp_path / "data")
    write_rows(data / "land_cover.parquet", "parcels", [])
    with pytest.raises(SchemaError, match="polygon_id should be bigint but is missing"):
        jobs.site_build(spark, str(data), str(tmp_path / "site"))
    assert not (tmp_path / "site").exists()
