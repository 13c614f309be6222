"""Compare each job expressible in SQL against its equivalent DuckDB query."""

import pytest

from arpent.catalog import get_sql_by_job
from tests.support.tables import assert_same_rows, read_json


@pytest.mark.parametrize("name", get_sql_by_job())
def test_job_matches_equivalent_sql(tables, name):
    result = tables.result(name)
    expected = tables.sql(get_sql_by_job()[name])
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize(
    ("name", "file", "order"),
    [
        ("crop_stats", "stats-culture.json", "pos"),
        ("cover_stats", "stats-cs.json", "pos"),
        ("zone_crop_profile", "stats-commune.json", "commune"),
        ("zone_cover_profile", "stats-commune-ocs.json", "commune"),
    ],
)
def test_published_statistics_are_sorted_and_preserve_nulls(tables, name, file, order):
    published = read_json(tables.output(name) / file)
    assert_same_rows(published, tables.run(name))
    assert [row[order] for row in published] == sorted(row[order] for row in published)
