"""Crop rotation analysis based on overlaying the parcel maps of consecutive years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from arpent.functions import outlines
from arpent.functions.measures import to_hectares
from arpent.operators.overlay import (
    MIN_OVERLAP_M2,
    deduplicate_geometries,
    subdivide_regions,
    sum_overlap_area,
)
from arpent.operators.spatial_join import box_join
from arpent.scratch import materialize_to_parquet


def crop_rotation(features: DataFrame) -> DataFrame:
    """Count overlaps with the next year's features and sum their hectares, per year and crop transition."""
    projected = outlines.reproject_geometry(
        outlines.coordinates_to_wkb("coordinates"), outlines.WGS_84, outlines.LAMBERT_93
    )
    polygons = features.filter(col("geometry_type").isin("Polygon", "MultiPolygon"))
    polygons = polygons.select(
        struct("file_id", "feature_no").alias("feature"),
        "campaign",
        "k",
        projected.alias("geom"),
    )
    pieces = subdivide_regions(
        deduplicate_geometries(materialize_to_parquet(polygons), "feature")[0]
    )

    candidates = box_join(pieces, pieces).filter(
        col("a.campaign").cast("long") + 1 == col("b.campaign")
    )
    transition_keys = {
        "from_year": col("a.campaign"),
        "from_code": col("a.k"),
        "to_code": col("b.k"),
    }
    pair_keys = {
        "earlier": col("a.feature"),
        "later": col("b.feature"),
        "n": col("a.n") * col("b.n"),
    }
    overlaps = sum_overlap_area(
        candidates,
        [expr.alias(name) for name, expr in (transition_keys | pair_keys).items()],
    )
    transitions = overlaps.filter(col("overlap_m2") >= MIN_OVERLAP_M2).groupBy(
        *transition_keys
    )
    overlap_ha = to_hectares(F.sum(col("n") * col("overlap_m2")))
    transitions = transitions.agg(
        F.sum("n").alias("n_links"), overlap_ha.alias("surface_ha")
    )
    origin_total_ha = F.sum("surface_ha").over(
        Window.partitionBy("from_year", "from_code")
    )
    return transitions.withColumn("part_of_origin", col("surface_ha") / origin_total_ha)
