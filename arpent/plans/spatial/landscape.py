"""Group land-cover polygons into larger regions by attribute or adjacency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arpent.functions.measures import to_hectares
from arpent.functions.positions import bbox_center, spatial_sort_keys
from arpent.operators.aggregates import area_by
from arpent.operators.dissolve import dissolve
from arpent.operators.joins import join_groups
from arpent.operators.neighbours import nearest_labels, connected_patches
from arpent.operators.selection import drop_missing
from arpent.plans.vocabulary import fill_missing_area, commune, cover_group, n_polygones
from arpent.scratch import checkpoint


def dissolve_cover(cover: DataFrame) -> DataFrame:
    """Dissolve polygons into one geometry per commune and cover group."""
    polygons = drop_missing(cover, "nom_officiel").select(
        commune(), cover_group(), "polygon_id", "bbox", "geom"
    )
    return dissolve(
        polygons,
        ["commune", "cs_top"],
        [*spatial_sort_keys(*bbox_center("bbox")), "polygon_id"],
    )


def cover_patches(cover: DataFrame) -> DataFrame:
    """Assign each readable polygon that has a cover group to its connected patch within that group."""
    polygons = cover.select("polygon_id", cover_group(), "area", "geom").filter(
        col("cs_top") != ""
    )
    members = checkpoint(connected_patches(polygons, "polygon_id", ["cs_top"]))
    patch_totals = fill_missing_area(
        area_by(members, ["component"], F.min("polygon_id").alias("patch_id"))
    )
    enriched = join_groups(
        members.drop("area"), checkpoint(patch_totals), ["component"], "n"
    )
    return enriched.select(
        "polygon_id",
        "cs_top",
        "patch_id",
        n_polygones(),
        to_hectares("area").alias("patch_ha"),
    )


def fill_missing_zone(cover: DataFrame) -> DataFrame:
    """Return the commune of the nearest labelled neighbours, and the hop count, for each polygon without a commune."""
    return nearest_labels(cover, "polygon_id", "nom_officiel").withColumnRenamed(
        "label", "commune"
    )
