"""Test commune name slugs and raw layer ingestion."""

from collections import Counter

from arpent.plans.ingest.intake import read_commune
from arpent.plans.vocabulary import DEFAULT_COMMUNE
from arpent.sources.schemas import TABLE_SCHEMAS
from tests.support.tables import (
    assert_same_rows,
    file_slug,
    grouped,
    name_slug,
    get_query_plan,
    read_parquet_rows,
)

CODE_COLUMN_BY_LAYER = {"parcels": "code_cultu", "land_cover": "cs24"}


def outcome(row, code_column):
    column_by_fault = {
        "no_geometry": "geom",
        "unreadable_geometry": "shape",
        "no_commune": "nom_officiel",
        "no_code": code_column,
    }
    return next(
        (fault for fault, column in column_by_fault.items() if row[column] is None),
        "accepted",
    )


def test_zone_manifest(tables):
    expected = [
        (
            layer,
            name,
            pos,
            file_slug(name),
            name_slug(name),
            file_slug(name) == name_slug(name),
        )
        for layer in CODE_COLUMN_BY_LAYER
        for pos, name in enumerate(
            sorted({row["nom_officiel"] for row in tables.rows(layer)} - {None}), 1
        )
    ]
    assert_same_rows(tables.run("zone_manifest"), expected)


def test_file_and_name_slugs_differ_on_special_characters(awkward):
    slugs = {
        row["commune"]: (row["file_slug"], row["name_slug"])
        for row in awkward.run("zone_manifest")
    }
    assert slugs["Nœux"] == ("nux", "n-ux")
    assert slugs["l’Orée"] == ("loree", "l-oree")
    assert slugs["???"] == ("commune", "")
    assert slugs["ﬁef ½"] == ("fief-12", "ef")


def test_slug_collisions(tables):
    expected = []
    for layer in CODE_COLUMN_BY_LAYER:
        name_counts = Counter(
            row["nom_officiel"] for row in tables.rows(layer) if row["geom"] is not None
        )
        del name_counts[None]
        for slug, names in grouped(name_counts, file_slug).items():
            expected += [
                (layer, name, slug, len(names), name_counts[name])
                for name in names
                if len(names) > 1
            ]
    assert_same_rows(tables.run("slug_collisions"), expected)


def test_layer_inspection(tables):
    expected = [
        (
            layer,
            name,
            pos,
            len(tables.rows(layer)),
            sum(row[name] is not None for row in tables.rows(layer)),
        )
        for layer in CODE_COLUMN_BY_LAYER
        for pos, name in enumerate(TABLE_SCHEMAS[layer].names, 1)
    ]
    assert_same_rows(tables.run("layer_inspection"), expected)


def test_layer_ingest_writes_each_row_once_unchanged(tables):
    expected_totals = []
    for layer, code_column in CODE_COLUMN_BY_LAYER.items():
        columns, rows_by_outcome = TABLE_SCHEMAS[layer].names, grouped(
            tables.rows(layer), lambda row: outcome(row, code_column)
        )
        expected_totals += [
            (layer, name, len(rows), sum(r["area"] or 0 for r in rows) / 1e4)
            for name, rows in rows_by_outcome.items()
        ]
        expected = [
            (
                *map(row.get, columns),
                name,
                "table" if name == "accepted" else "quarantine",
            )
            for name, rows in rows_by_outcome.items()
            for row in rows
        ]
        written_rows = read_parquet_rows(tables.output("layer_ingest") / layer)
        assert_same_rows(
            [
                tuple(map(row.get, [*columns, "outcome", "part"]))
                for row in written_rows
            ],
            expected,
            tolerance=0,
        )
    assert_same_rows(tables.run("layer_ingest"), expected_totals)


def test_read_commune_uses_partition_pruning(spark, awkward):
    commune_df = read_commune(
        spark, str(awkward.output("layer_ingest") / "parcels"), DEFAULT_COMMUNE
    )
    rows = grouped(
        awkward.rows("parcels"),
        lambda row: (row["nom_officiel"], outcome(row, "code_cultu")),
    )
    assert {row.parcel_id for row in commune_df.collect()} == {
        row["parcel_id"] for row in rows[DEFAULT_COMMUNE, "accepted"]
    }
    assert any(
        "PartitionFilters" in line and "bucket" in line
        for line in get_query_plan(commune_df).splitlines()
    )
