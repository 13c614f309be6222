"""Polygon adjacency based on identical boundary segments, and operators on the resulting graph.

Segments are grouped by their coordinates. Nearly all belong to one or two polygons, which `min` and `max` identify
without a self-join. When more polygons share a segment, each is linked to a single hub rather than pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from arpent.functions import outlines
from arpent.functions.positions import spatial_sort_keys
from arpent.operators.aggregates import count_by
from arpent.operators.graphs import connected_components, nearest_source
from arpent.operators.joins import broadcast_if_small, join_groups
from arpent.operators.selection import drop_missing
from arpent.scratch import checkpoint, materialize_to_parquet
from arpent.session import run_concurrently

SEGMENT_COLUMNS = ["x0", "y0", "x1", "y1"]


def geometry_digests(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Replace each geometry with an order-independent 128-bit `digest` of its segment set, dropping empty sets."""
    ordered = layer.withColumn(geom, sort_array(outlines.segments(geom))).filter(
        size(geom) > 0
    )
    deduplicated = ordered.withColumn(
        geom, F.filter(geom, lambda segment, i: ~segment.eqNullSafe(get(geom, i - 1)))
    )
    hashes = [xxhash64(lit(half), geom).alias(half) for half in ("high", "low")]
    return deduplicated.withColumn("digest", struct(*hashes)).drop(geom)


def connected_patches(
    layer: DataFrame, id_column: str, keys: Sequence[str], geom: str = "geom"
) -> DataFrame:
    """Replace each parseable geometry with its connected `component` among adjacent polygons with equal `keys`."""
    parsed_columns = {
        "reason": outlines.get_parse_error(geom),
        geom: outlines.segments(geom),
    }
    decoded = drop_missing(layer, geom).withColumns(parsed_columns)
    valid = materialize_to_parquet(decoded.filter(isnull("reason")).drop("reason"))
    links = _adjacency_links(
        valid.select(col(id_column).alias("id"), *keys, inline(geom)), keys
    )
    members = valid.drop(geom).join(
        connected_components(links).withColumnRenamed("node", id_column),
        id_column,
        "left",
    )
    return members.withColumn("component", coalesce("component", id_column))


def nearest_labels(
    layer: DataFrame, id_column: str, label: str, geom: str = "geom"
) -> DataFrame:
    """For each unlabelled row, return the smallest `label` of the nearest labelled rows and their distance in `hops`.

    Both are null if no labelled row is reachable through adjacent polygons. Only the segments of unlabelled rows are
    grouped; segments of labelled rows are just joined against them.
    """
    # Polygons get even node ids; the hubs of segments shared by more than two polygons get odd ones.
    unlabelled = layer.filter(isnull(label)).select(
        id_column, outlines.segments(geom).alias("segments")
    )
    unlabelled = materialize_to_parquet(
        unlabelled.withColumn("node", 2 * monotonically_increasing_id())
    )
    segments = unlabelled.select(col("node").alias("id"), inline("segments"))

    def find_links() -> DataFrame:
        # A direct hop has length 2, so that a path through a hub costs the same (1 + 1).
        endpoints = {"a": coalesce(2 * col("hub") + 1, "a")}
        return _adjacency_links(segments, []).withColumns(
            endpoints | {"length": when(isnull("hub"), 2).otherwise(1)}
        )

    def find_sources() -> DataFrame:
        segment_counts = broadcast_if_small(count_by(segments, SEGMENT_COLUMNS))
        matched = _explode_segments(layer.filter(isnotnull(label)), [label], geom).join(
            segment_counts, SEGMENT_COLUMNS
        )
        boundary_labels = checkpoint(
            matched.groupBy(*SEGMENT_COLUMNS, "n").agg(F.min(label).alias("label"))
        )
        first_hops = join_groups(segments, boundary_labels, SEGMENT_COLUMNS, "n")
        return first_hops.select(
            col("id").alias("node"), lit(2).cast("long").alias("distance"), "label"
        )

    links, sources = run_concurrently(layer.sparkSession, find_links, find_sources)
    reached = nearest_source(links, sources, spatial_sort_keys(col("x0"), col("y0")))
    hops = (col("distance") / 2).cast("int")
    return (
        unlabelled.select(id_column, "node")
        .join(reached, "node", "left")
        .select(id_column, "label", hops.alias("hops"))
    )


def _explode_segments(
    layer: DataFrame, columns: Sequence[Column | str], geom: str
) -> DataFrame:
    return layer.withColumn(geom, outlines.segments(geom)).select(
        *columns, inline(geom)
    )


def _adjacency_links(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each segment's smallest polygon id `a` to the polygons `b` sharing it, located near (`x0`, `y0`).

    If a segment occurs more than twice, its links carry a unique id for that segment in `hub`.
    """
    segment_keys = [*keys, *SEGMENT_COLUMNS]
    owners = segments.groupBy(*segment_keys).agg(
        F.min("id").alias("a"), F.max("id").alias("b"), count("*").alias("n")
    )
    hub_key = when(col("n") > 2, struct(*segment_keys, "n")).alias("crowd")
    pairs = checkpoint(
        owners.filter("a < b")
        .groupBy("a", "b", hub_key)
        .agg(*(F.min(c).alias(c) for c in ("x0", "y0")))
    )

    hubs = pairs.filter(isnotnull("crowd")).select(
        "a", "crowd.*", monotonically_increasing_id().alias("hub")
    )
    members = join_groups(segments, checkpoint(hubs), segment_keys, "n")
    hub_links = checkpoint(members.select("a", col("id").alias("b"), "hub", "x0", "y0"))
    return hub_links.unionByName(
        pairs.filter(isnull("crowd")).drop("crowd"), allowMissingColumns=True
    )
