"""Entry points for the land cover statistics."""

from pyspark.sql import DataFrame, SparkSession

from arpent.plans.cover import change, statistics
from arpent.scratch import output_path
from arpent.sources.json_arrays import write_json_array
from arpent.sources.schemas import COVER_BY_YEAR
from arpent.sources.tables import load


def cover_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `stats-cs.json`: one row per cover code of 2024, with its polygons, hectares and share.

    Dashboards draw from this small file and never load the layer.
    """
    stats = statistics.cover_stats(load(spark, data_dir, "land_cover", "cs24", "area"))
    return write_json_array(stats, output_path(spark, out_dir, "stats-cs.json"))


def cover_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cover codes to their groups (CS1, CS2, etc.), ranked by descending area.

    Malformed and missing codes form separate groups, so the totals reconcile with the full layer.
    """
    return statistics.cover_composition(
        load(spark, data_dir, "land_cover", "cs24", "area")
    )


def top_codes_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 codes by area in each cover group."""
    return statistics.top_codes_by_group(
        load(spark, data_dir, "land_cover", "cs24", "area")
    )


def cover_map_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a palette index to each land cover polygon.

    Groups cycle through the six colours in order of area; 0 is grey.
    """
    return statistics.cover_map_slots(
        load(spark, data_dir, "land_cover", "polygon_id", "cs24", "area", "geom")
    )


def cover_use_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate land cover and land use, with area shares along both axes.

    Each cover code's dominant use is flagged, which helps interpret undocumented codes.
    """
    return statistics.cover_use_matrix(
        load(spark, data_dir, "land_cover", "cs24", "us24", "area")
    )


def cover_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the dot-separated cover codes into a tree of totals with a single root.

    Each row includes the parent node and the share of its area, as needed for a sunburst chart or treemap.
    """
    return statistics.cover_hierarchy(
        load(spark, data_dir, "land_cover", "cs24", "area")
    )


def map_tile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize land cover per web map tile for zoom levels 9 to 15.

    At low zoom, a map can colour tiles by their dominant group instead of loading polygons.
    """
    return statistics.map_tile_stats(
        load(spark, data_dir, "land_cover", "cs24", "area", "bbox")
    )


def cover_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cover group transition matrix for each pair of consecutive survey years and for the full period.

    This shows, for example, how much farmland was built on.
    """
    return change.cover_transitions(
        load(spark, data_dir, "land_cover", *COVER_BY_YEAR.values(), "area")
    )


def zone_cover_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time series of hectares for each commune and cover group.

    Years in which a group is absent are filled with 0, so its appearance or disappearance is reported as a change.
    """
    return change.zone_cover_trend(
        load(
            spark,
            data_dir,
            "land_cover",
            "nom_officiel",
            *COVER_BY_YEAR.values(),
            "area"
        )
    )
