"""Land cover statistics for the latest survey year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    count,
    explode,
    lit,
    sequence,
    size,
    split,
    substring,
    try_divide,
    when,
)

from arpent.functions.columns import ranking_sort_keys
from arpent.functions.measures import dominant_class, to_hectares, share_of_total
from arpent.functions.positions import bbox_center, tile_x, tile_y
from arpent.operators.aggregates import area_by, roll_up
from arpent.operators.geometry import add_lon_lat
from arpent.operators.labels import assign_category_slots
from arpent.operators.ranking import rank_classes, top_k_per_group
from arpent.operators.selection import drop_missing
from arpent.plans.vocabulary import (
    fill_missing_area,
    cover_group,
    n_polygones,
    surface_ha,
)
from arpent.scratch import checkpoint

N_COLOURS = 6
N_CHARTED_CODES = 15

# Codes matching this pattern form the hierarchy under ROOT_NODE; all others are grouped into OTHER_NODE.
COVER_CODE_PATTERN = r"\ACS[0-9]+(\.[0-9]+)*\z"
OTHER_NODE, ROOT_NODE = "other", "all"


def cover_stats(cover: DataFrame, totalled: bool = False) -> DataFrame:
    """Compute polygon count, hectares and area share per cover code, including the null code.

    Set `totalled` if `cover` is already aggregated by `cs24` and any other keys.
    """
    aggregate = roll_up if totalled else area_by
    code_stats = aggregate(cover, [col("cs24").alias("code")]).select(
        "code",
        cover_group("code"),
        n_polygones(),
        surface_ha(),
        share_of_total("area").alias("part_surface"),
    )
    return rank_classes(code_stats, ranking_sort_keys("surface_ha", "code")).orderBy(
        "pos"
    )


def cover_composition(cover: DataFrame) -> DataFrame:
    """Rank cover groups by area. Pre-aggregating by code derives the group once per code instead of once per row."""
    by_group = fill_missing_area(roll_up(area_by(cover, ["cs24"]), [cover_group()]))
    return rank_classes(
        by_group.select("cs_top", n_polygones(), surface_ha()),
        ranking_sort_keys("surface_ha", "cs_top"),
    )


def top_codes_by_group(cover: DataFrame, k: int = N_CHARTED_CODES) -> DataFrame:
    """Return the top `k` codes by area in each cover group."""
    code_totals = fill_missing_area(area_by(cover, [col("cs24").alias("code")])).select(
        "*", cover_group("code"), surface_ha()
    )
    top_codes = top_k_per_group(
        code_totals, ["cs_top"], ranking_sort_keys("surface_ha", "code"), k
    )
    return top_codes.select("cs_top", "pos", "code", n_polygones(), "surface_ha")


def cover_map_slots(cover: DataFrame, n_colours: int = N_COLOURS) -> DataFrame:
    """Assign palette indexes (default 0) to polygons with a geometry. The map groups by three-character code prefix."""
    polygons = drop_missing(cover, "geom").select("polygon_id", "cs24")
    sort_keys = ranking_sort_keys("surface_ha", "cs_top")
    slots = assign_category_slots(
        polygons,
        substring("cs24", 1, 3),
        cover_composition(cover),
        "cs_top",
        sort_keys,
        n_colours,
    )
    return slots.fillna({"slot": 0})


def cover_use_matrix(cover: DataFrame) -> DataFrame:
    """Cross-tabulate cover and use codes, with area shares along both axes and a flag for each cover's main use."""
    pair_totals = rank_classes(
        fill_missing_area(area_by(cover, ["cs24", "us24"])),
        ranking_sort_keys("area", "us24"),
        ["cs24"],
    )
    return pair_totals.select(
        "cs24",
        "us24",
        n_polygones(),
        surface_ha(),
        share_of_total("area", "cs24").alias("part_of_cover"),
        share_of_total("area", "us24").alias("part_of_use"),
        (col("pos") == 1).alias("is_main_use"),
    )


def cover_hierarchy(cover: DataFrame) -> DataFrame:
    """Aggregate at every level of the cover code hierarchy, with each node's share of its parent's area."""
    code_segments = when(
        col("cs24").rlike(COVER_CODE_PATTERN), split("cs24", r"\.")
    ).otherwise(lit([OTHER_NODE]))
    depth = col("depth")

    def node_at(level):
        return when(level == 0, ROOT_NODE).when(
            level > 0, array_join(F.slice("levels", 1, level), ".")
        )

    code_totals = fill_missing_area(area_by(cover, ["cs24"])).withColumn(
        "levels", code_segments
    )
    exploded = code_totals.withColumn(
        "depth", explode(sequence(lit(0), size("levels")))
    )
    nodes = checkpoint(
        roll_up(
            exploded,
            [
                node_at(depth).alias("node"),
                node_at(depth - 1).alias("parent_node"),
                "depth",
            ],
        )
    )
    tree = nodes.join(
        nodes.select("node", "area").toDF("parent_node", "parent_area"),
        "parent_node",
        "left",
    )
    parent_share = try_divide("area", "parent_area").alias("part_of_parent")
    return tree.select(
        "node", "parent_node", "depth", n_polygones(), surface_ha(), parent_share
    )


def map_tile_stats(cover: DataFrame, zooms: Sequence[int] = range(9, 16)) -> DataFrame:
    """Summarize land cover per web map tile, assigning polygons to tiles by their bounding box centre.

    Polygons are aggregated once, at the maximum zoom; tile coordinates at lower zooms are derived by a right bit shift.
    """
    max_zoom = max(zooms)
    points = add_lon_lat(
        drop_missing(cover.withColumns(dict(zip("xy", bbox_center("bbox")))), "x", "y")
    )
    leaf_coords = [
        tile_x(col("lon"), max_zoom).alias("tile_x"),
        tile_y(col("lat"), max_zoom).alias("tile_y"),
    ]
    leaf_totals = fill_missing_area(area_by(points, [*leaf_coords, "cs24"])).withColumn(
        "zoom", explode(lit(list(zooms)))
    )

    zoom_delta = max_zoom - col("zoom")
    ancestor_coords = [
        call_function("shiftright", col(axis), zoom_delta).alias(axis)
        for axis in ("tile_x", "tile_y")
    ]
    tile_keys = ["zoom", "tile_x", "tile_y"]
    return cover_profile(
        group_totals(
            roll_up(leaf_totals, ["zoom", *ancestor_coords, "cs24"]), tile_keys
        ),
        tile_keys,
    )


def group_totals(
    code_totals: DataFrame, zone_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up totals by zone and `cs24` to zone and cover group, adding `n_codes` and any `extra_aggs`."""
    return roll_up(
        code_totals.repartition(*zone_keys),
        [*zone_keys, cover_group()],
        count("cs24").alias("n_codes"),
        *extra_aggs,
    )


def cover_profile(
    by_group: DataFrame, zone_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Summarize `group_totals` output per zone: totals, code count, dominant cover group and any `extra_aggs`."""
    return by_group.groupBy(*zone_keys).agg(
        F.sum("n").alias("n_polygones"),
        to_hectares(F.sum("area")).alias("surface_ha"),
        F.sum("n_codes").alias("n_codes"),
        dominant_class("cs_top", "area").alias("cs_top_dominant"),
        *extra_aggs,
    )
