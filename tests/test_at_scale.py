"""Check that jobs return the same results on their large-data code paths: broadcasts are disabled, keys are salted,
grid cells exceed their row limit, and rows are spread across many partitions and batches.
"""

import pytest

from arpent.operators import graphs, joins, spatial_join
from arpent.plans.spatial import intersections
from tests.support.tables import (
    FORCE_SHUFFLE_CONF,
    InputTables,
    assert_same_rows,
    session_settings,
)

JOBS = [
    "cover_at_parcel_centre",
    "cover_map_slots",
    "cover_patches",
    "crop_chapter_model",
    "duplicate_parcels",
    "export_refresh",
    "fill_missing_zone",
    "nearest_cover",
    "parcel_cover_overlay",
    "parcel_overlaps",
    "simplify_shared_borders",
    "zone_crop_profile",
    "zone_manifest",
    "zone_typology",
]


@pytest.fixture(scope="module")
def strained(spark, awkward, tmp_path_factory):
    tables = InputTables(spark, awkward.folder, tmp_path_factory.mktemp("out"))
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, FORCE_SHUFFLE_CONF
    ):
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(joins, "ROWS_PER_SALT", 4)
        patch.setattr(spatial_join, "MAX_ROWS_PER_CELL", 8)
        patch.setattr(graphs, "LINKS_PER_BLOCK", 10)
        patch.setattr(intersections, "COPIES_PER_LOT", 2)
        patch.setattr(intersections, "PAIRS_PER_TASK", 50)
        tables.run_ahead(JOBS)
        return {name: tables.run(name) for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_large_data_code_paths_match_default_results(awkward, strained, name):
    assert_same_rows(strained[name], awkward.run(name), tolerance=1e-6)
