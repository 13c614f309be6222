"""Helpers for writing small input tables, running jobs on them and comparing rows."""

import io
import json
import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from functools import cache
from inspect import signature
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent.catalog import jobs
from arpent.sources.schemas import TABLE_SCHEMAS
from arpent.sources.tables import from_records
from tests.support.geometry import from_wkb

# Simulate large inputs on small data: many partitions, many Arrow batches and no automatic broadcast joins.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


class InputTables:
    """A directory of input tables. Job results are cached, so each job runs once across tests."""

    def __init__(self, spark, folder: Path, out: Path):
        self.spark = spark
        self.folder = str(folder)
        self.out = out

    @cache
    def rows(self, table: str) -> list[dict]:
        """Read a table's rows, adding the decoded geometry as `shape` for spatial layers."""
        rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        return [
            row | {"shape": from_wkb(row["geom"])} if "geom" in row else row
            for row in rows
        ]

    def readable(self, table: str) -> list[dict]:
        return [row for row in self.rows(table) if row["shape"] is not None]

    @cache
    def result(self, name: str) -> pa.Table:
        job = jobs()[name]
        options = (
            {"out_dir": str(self.out / name)}
            if "out_dir" in signature(job).parameters
            else {}
        )
        return job(self.spark, self.folder, **options).toArrow()

    def run_ahead(self, names: Iterable[str]) -> None:
        """Run jobs concurrently to warm the cache. A failed job is rerun by its test, which then reports the error."""
        with ThreadPoolExecutor(6) as pool:
            for name in names:
                pool.submit(self.result, name)

    def run(self, name: str) -> list[dict]:
        return self.result(name).to_pylist()

    def output(self, name: str) -> Path:
        """Run a job if needed and return its output directory."""
        self.result(name)
        return self.out / name

    def paired(self, name: str, source_rows: list[dict]) -> list[tuple[dict, dict]]:
        """Join source rows one-to-one with the job's result rows on the ID column."""
        key = self.result(name).column_names[0]
        assert sorted(row[key] for row in self.run(name)) == sorted(
            row[key] for row in source_rows
        )
        results_by_id = {row[key]: row for row in self.run(name)}
        return [(source, results_by_id[source[key]]) for source in source_rows]

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as conn:
            for name in TABLE_SCHEMAS:
                conn.register(name, pq.read_table(f"{self.folder}/{name}.parquet"))
            return pa.table(conn.sql(query))


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write all input tables. Omitted tables are written empty, and columns missing from a row are null."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def create_df(spark, rows: list[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return from_records(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_parquet_rows(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def read_json(path: Path):
    return json.loads(path.read_text(encoding="utf-8"))


def assert_same_rows(actual: list, expected: list, tolerance: float = 1e-9) -> None:
    """Assert that two lists of rows (dicts or tuples) match, ignoring row order."""

    def sort_rows(rows):
        values = [
            tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
        ]
        return sorted(
            values,
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=tolerance) if isinstance(v, float) else v
            for v in expected_row
        )


def grouped(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def cover_group(code):
    return None if code is None else re.match("(CS[0-9]+)?", code)[0]


def rounded_hectares(area):
    return None if area is None else math.floor(area / 10000 * 1000 + 0.5) / 1000


def file_slug(name):
    ascii_name = "".join(filter(str.isascii, unicodedata.normalize("NFKD", name)))
    return "-".join(re.findall("[a-z0-9]+", ascii_name.lower())) or "commune"


def name_slug(name):
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", name)
        if not unicodedata.combining(char)
    )
    return "-".join(re.findall("[a-z0-9]+", unaccented.lower()))


def apply_updates(parcels: list[dict], updates: list[dict]) -> list[dict]:
    """Return the parcels after applying all upserts and deletes in event-time order."""
    ordered_rows = parcels + sorted(
        updates, key=lambda update: (update["changed_at"], update["update_id"])
    )
    return [
        row
        for row in {row["parcel_id"]: row for row in ordered_rows}.values()
        if not row.get("is_delete")
    ]


def get_latest_chapters(dictionary: list[dict]) -> dict:
    entries = sorted(dictionary, key=lambda entry: entry["sheet_row"])
    return {
        entry["code_culture"]: entry["nom_chapitre"]
        for entry in entries
        if entry["code_culture"] is not None
    }
