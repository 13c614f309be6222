"""Spatial overlay and nearest-neighbour queries.

Identical geometries are deduplicated before joining, so each distinct geometry is matched only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from arpent.functions.positions import bbox_center
from arpent.operators.overlay import (
    MIN_OVERLAP_M2,
    deduplicate_geometries,
    points_in_regions,
    subdivide_regions,
    sum_overlap_area,
)
from arpent.operators.proximity import nearest_shapes
from arpent.operators.selection import drop_missing, project_layer
from arpent.operators.spatial_join import box_join
from arpent.plans.vocabulary import cover_group
from arpent.scratch import checkpoint
from arpent.session import run_concurrently

COPIES_PER_LOT = 300
PAIRS_PER_TASK = 2_000_000


def cover_at_parcel_centre(parcels: DataFrame, cover: DataFrame) -> DataFrame:
    """Count the cover polygons containing each parcel's bounding box centre and return the one with the lowest ID."""
    distinct_cover, _ = deduplicate_geometries(
        cover.select("polygon_id", "cs24", "us24", "geom"), "polygon_id"
    )
    x, y = bbox_center("bbox")
    centres = drop_missing(
        project_layer(parcels, {"x": x, "y": y}, keep=["parcel_id"]), "x", "y"
    )

    first_match = F.min(struct("polygon_id", "cs24", "us24")).alias("first")
    pairs = points_in_regions(centres, subdivide_regions(distinct_cover))
    matches = pairs.groupBy("parcel_id").agg(
        F.sum("n").cast("int").alias("n_hits"), first_match
    )
    joined = parcels.select("parcel_id", "code_cultu").join(
        matches, "parcel_id", "left"
    )
    return joined.select(
        "parcel_id", "code_cultu", coalesce("n_hits", lit(0)).alias("n_hits"), "first.*"
    )


def parcel_cover_overlay(parcels: DataFrame, cover: DataFrame) -> DataFrame:
    """Sum the overlap in square metres per parcel and cover group. Duplicate polygons each count towards the sum."""
    distinct_cover, _ = deduplicate_geometries(
        cover.select("polygon_id", cover_group(), "geom"), "polygon_id"
    )
    parcel_pieces, cover_pieces = run_concurrently(
        parcels.sparkSession,
        lambda: subdivide_regions(parcels.select("parcel_id", "code_cultu", "geom")),
        lambda: subdivide_regions(distinct_cover),
    )
    candidates = box_join(parcel_pieces, cover_pieces)
    overlaps = sum_overlap_area(
        candidates, ["a.parcel_id", "b.cs_top", "a.code_cultu"], weight=col("b.n")
    )
    return overlaps.filter(col("overlap_m2") >= MIN_OVERLAP_M2)


def nearest_cover(parcels: DataFrame, cover: DataFrame, group: str) -> DataFrame:
    """Find each parcel's nearest polygon in a cover group and its distance in metres.

    Both are null if the parcel or the cover group has no geometry.
    """
    targets, _ = deduplicate_geometries(
        cover.filter(cover_group() == group).select("polygon_id", "cs24", "geom"),
        "polygon_id",
    )
    nearest = nearest_shapes(parcels, "parcel_id", targets.drop("n"), "polygon_id")
    return parcels.select("parcel_id", "code_cultu").join(nearest, "parcel_id", "left")


def parcel_overlaps(parcels: DataFrame) -> DataFrame:
    """Find overlapping parcel pairs, with the overlap in square metres and as a fraction of the smaller parcel."""
    distinct_parcels, duplicates = deduplicate_geometries(
        parcels.select("parcel_id", "geom"), "parcel_id"
    )
    pairs = checkpoint(_overlapping_geometry_pairs(subdivide_regions(distinct_parcels)))

    # Expand geometry pairs back into parcel pairs only after the spatial join. Salt the duplicate groups so that each
    # row expands one pair of buckets, and scale the partition count with the number of parcel pairs.
    salt = pmod(xxhash64("parcel_id"), _n_salt_buckets("n")).alias("lot")
    buckets = checkpoint(
        duplicates.groupBy("first", salt).agg(collect_list("parcel_id").alias("ids"))
    )
    n_pairs = pairs.agg(F.sum(col("n_one") * col("n_other"))).first()[0] or 0
    for side in ("one", "other"):
        pairs = pairs.withColumn(
            "lot", explode(sequence(lit(0), _n_salt_buckets(f"n_{side}") - 1))
        )
        pairs = pairs.join(
            buckets.toDF(side, "lot", f"{side}_ids"), [side, "lot"], "left"
        ).drop("lot")
    pairs = pairs.repartition(
        n_pairs // PAIRS_PER_TASK + 1, "one", "other", "one_ids", "other_ids"
    )
    for side in ("one", "other"):
        pairs = pairs.withColumn(
            f"{side}_id", explode(coalesce(f"{side}_ids", array(side)))
        )
    return pairs.filter("one < other OR one_id < other_id").select(
        least("one_id", "other_id").alias("parcel_a"),
        greatest("one_id", "other_id").alias("parcel_b"),
        "overlap_m2",
        try_divide("overlap_m2", "smaller").alias("part_of_smaller"),
    )


def _overlapping_geometry_pairs(pieces: DataFrame) -> DataFrame:
    """Find overlapping geometry pairs (`one`, `other`), identifying each geometry by its first parcel ID.

    A geometry with duplicates is also paired with itself.
    """
    left_id = col("a.parcel_id")
    right_id = col("b.parcel_id")
    candidates = box_join(pieces, pieces).filter(
        (left_id < right_id) | ((left_id == right_id) & (col("a.n") > 1))
    )
    keys = {
        "one": left_id,
        "other": right_id,
        "n_one": col("a.n"),
        "n_other": col("b.n"),
    }
    keys["smaller"] = least("a.region_area", "b.region_area")
    overlaps = sum_overlap_area(
        candidates, [expr.alias(name) for name, expr in keys.items()]
    )
    return overlaps.filter(col("overlap_m2") >= MIN_OVERLAP_M2)


def _n_salt_buckets(count_col: str) -> Column:
    return ceil(col(count_col) / COPIES_PER_LOT)
