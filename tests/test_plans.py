"""Test the physical plan properties that jobs need to scale, and that every job handles empty input."""

import re

import pytest

from arpent.catalog import jobs
from arpent.plans.zones.profiles import zone_crop_profile
from arpent.sources.tables import load_crops
from tests.support.tables import InputTables, get_query_plan, write_tables


@pytest.fixture
def plan(spark, awkward):
    return lambda name: get_query_plan(jobs()[name](spark, awkward.folder))


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["crop_counts", "top_crops_by_zone", "cover_transitions", "map_tile_stats"]
)
def test_statistics_jobs_scan_once_without_geometry_or_python_udfs(plan, name):
    plan_text = plan(name)
    assert len(re.findall(r"Location: .*(parcels|land_cover)\.parquet", plan_text)) == 1
    assert "geom" not in plan_text and "Python" not in plan_text


def test_zone_crop_profile_uses_two_shuffles_and_no_single_partition(spark, awkward):
    plan_text = get_query_plan(zone_crop_profile(*load_crops(spark, awkward.folder)))
    assert (
        count_plan_nodes(plan_text, "Exchange"),
        count_plan_nodes(plan_text, "BroadcastHashJoin"),
        count_plan_nodes(plan_text, "Scan"),
    ) == (2, 1, 2)
    assert "SinglePartition" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "prepare_for_web",
        "snap_layer",
        "repair_layer",
        "viewport_parcels",
        "geometry_json",
    ],
)
def test_geometry_jobs_use_one_arrow_eval_and_no_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        count_plan_nodes(plan_text, "ArrowEvalPython"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 0)


def test_commune_filter_is_pushed_down(plan):
    assert re.search(r"PushedFilters: .*EqualTo\(nom_officiel", plan("zone_breakdown"))


def test_sample_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 20, Partial", plan("sample_map_preview"))


def test_geojson_is_reparsed_only_on_failure(plan):
    primary_parse, fallback_parse = (
        line
        for line in plan("zone_cover_list").splitlines()
        if "from_json(StructField(parts" in line
    )
    assert primary_parse.count("from_json(") == fallback_parse.count("from_json(") == 1
    assert re.search(
        r"explode\(CASE WHEN isnull\(\S*features\S*\) THEN", fallback_parse
    )


def test_all_jobs_handle_empty_tables(spark, tmp_path):
    empty_tables = InputTables(spark, write_tables(tmp_path / "data"), tmp_path)
    empty_tables.run_ahead(jobs())
    row_counts = {
        name: len(empty_tables.result(name))
        for name in jobs()
        if len(empty_tables.result(name))
    }
    assert row_counts == {
        "approx_zone_diversity": 1,
        "chapter_composition": 1,
        "layer_totals": 2,
        "site_build": 8,
        "layer_inspection": 22,
    }
    assert list(empty_tables.run("approx_zone_diversity")[0].values()) == [
        None,
        0,
        0,
        0,
    ]
