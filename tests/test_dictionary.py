"""Tests for reading, sorting and merging crop dictionary workbooks."""

import pytest

from arpent.plans.dictionary.jobs import dictionary_merge
from arpent.sources.schemas import DICTIONARY_COLUMNS
from arpent.sources.workbooks import read_workbooks
from tests.support.awkward import SHEETS, make_edge_case_tables
from tests.support.tables import (
    assert_same_rows,
    grouped,
    read_json,
    read_parquet_rows,
    write_tables,
)
from tests.support.xlsx import workbook


def test_all_cell_types_are_read_as_strings(awkward):
    first = [
        (2, 1, "BLE", "Blé ancien", "10", "A & B"),
        (4, 2, "OLD", " Vieux ", "2", None),
        (6, 3, "OLD", None, None, None),
        (5, 4, None, "Sans code", None, None),
    ]
    second = [(4, 1, "7", "", None, None), (2, 2, "OLD", "Local", None, None)]
    expected = [
        (wb_id, *row, None, None)
        for wb_id, rows in {1: first, 2: second, 5: first}.items()
        for row in rows
    ]
    assert_same_rows(awkward.run("dictionary_export"), expected)


def test_quarantines_invalid_workbooks_but_not_empty_ones(awkward):
    folder = awkward.output("dictionary_export")
    quarantined = read_parquet_rows(folder / "_quarantine/dictionaries")
    reasons = {row["workbook_id"]: row["reason"].split(":")[0] for row in quarantined}
    corrupt_reason = "not a readable XLSX file"
    assert reasons == {
        4: "no code_culture header",
        6: corrupt_reason,
        7: corrupt_reason,
        8: "the file is missing",
    }
    assert sorted(file.name for file in (folder / "dictionaries").iterdir()) == [
        "1.json",
        "2.json",
        "3.json",
        "5.json",
    ]
    assert read_json(folder / "dictionaries/3.json") == []


def test_dictionary_export_writes_each_workbook_in_order(tables):
    for workbook_id, rows in grouped(
        tables.run("dictionary_export"), "workbook_id"
    ).items():
        rows.sort(
            key=lambda row: [
                (row[c] is None, row[c])
                for c in ("num_chapitre", "code_culture", "sheet_row")
            ]
        )
        assert [row["pos"] for row in rows] == list(range(1, len(rows) + 1))
        written = read_json(
            tables.output("dictionary_export") / f"dictionaries/{workbook_id}.json"
        )
        assert written == [
            {name: row[name] for name in DICTIONARY_COLUMNS} for row in rows
        ]


def test_dictionary_merge(tables):
    editions = {
        row["workbook_id"]: row["edition"] for row in tables.rows("crop_workbooks")
    }
    entries = [
        row | {"edition": editions[row["workbook_id"]]}
        for row in tables.run("dictionary_export")
    ]
    entries += [
        row | {"edition": 2026, "workbook_id": None}
        for row in tables.rows("crop_dictionary")
    ]
    expected = []
    for code, rows in grouped(entries, "code_culture").items():
        latest = max(
            rows,
            key=lambda r: (
                r["edition"],
                r["workbook_id"] is None,
                r["workbook_id"],
                r["sheet_row"],
            ),
        )
        n_names = len({row["nom_culture"] for row in rows} - {None})
        if code is not None:
            expected.append(
                (
                    *(
                        latest[c]
                        for c in (*DICTIONARY_COLUMNS, "edition", "workbook_id")
                    ),
                    len(rows),
                    n_names,
                )
            )
    assert_same_rows(tables.run("dictionary_merge"), expected)


def test_incremental_merge_of_overlapping_batches_matches_full_merge(
    spark, awkward, tmp_path
):
    inputs = make_edge_case_tables()
    for batch in (inputs["crop_workbooks"][1:], inputs["crop_workbooks"][:3]):
        data = write_tables(
            tmp_path / "data",
            crop_dictionary=inputs["crop_dictionary"],
            crop_workbooks=batch,
        )
        merged_df = dictionary_merge(spark, str(data), str(tmp_path))
    assert_same_rows(merged_df.collect(), awkward.run("dictionary_merge"))


def test_read_workbooks_from_files(spark, tmp_path):
    (tmp_path / "list.xlsx").write_bytes(workbook(SHEETS[2]))
    entries_df = read_workbooks(
        spark, str(tmp_path), ["code_culture", "nom_culture"]
    ).drop("path")
    assert_same_rows(entries_df.collect(), [(2, "OLD", "Local"), (4, "7", "")])
    with pytest.raises(Exception, match="list.xlsx: no code header"):
        read_workbooks(spark, str(tmp_path), ["code"]).collect()


def test_code_without_entries_is_deleted_and_can_be_reinserted(spark, tmp_path):
    for codes in (["BLE", "ORG"], ["BLE"], ["BLE", "ORG"]):
        entries = [
            {"sheet_row": row, "code_culture": code} for row, code in enumerate(codes)
        ]
        df = dictionary_merge(
            spark,
            str(write_tables(tmp_path / "data", crop_dictionary=entries)),
            str(tmp_path),
        )
        assert sorted(df.select("code_culture", "n_entries").collect()) == [
            (code, 1) for code in codes
        ]
