"""Topology-preserving simplification of a polygon coverage.

Each shared border is split into arcs at the points where it branches or ends. Both polygons simplify an arc identically
between the same two fixed points, so they still match without being processed in the same task. Unshared borders, such
as the edge of the layer or of an existing gap, do not move. As every polygon also stays valid and keeps its winding
order, the covered area stays exactly the same: no new gaps or overlapping neighbours are introduced.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    rint,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from arpent.functions import outlines
from arpent.functions.outlines import WEB_TOLERANCE
from arpent.operators.joins import broadcast_if_small, join_groups
from arpent.operators.key_ranges import SMALL_PAGE_OPTIONS, key_range_filter
from arpent.operators.ranking import last_per_key
from arpent.scratch import checkpoint, materialize_to_parquet


def simplify_shared_borders(
    layer: DataFrame,
    id_column: str,
    geom: str = "geom",
    tolerance: float = WEB_TOLERANCE,
) -> DataFrame:
    """Return the rows with a parseable geometry, repaired and simplified, with `n_points_in` and `n_points_out`.

    If a polygon needs more points to stay valid, they become fixed, and the next pass reprocesses the polygons that
    share them. Vertices are stored sorted by point hash and polygons by id, so those passes skip most unrelated data.
    """
    normalized = layer.withColumns(
        {
            "n_points_in": outlines.measure_geometry(geom).n_points,
            geom: outlines.normalize_geometry(geom),
        }
    )
    shapes = materialize_to_parquet(normalized.filter(isnotnull(geom)))
    vertices = materialize_to_parquet(
        _explode_vertices(shapes, id_column, geom).sortWithinPartitions("point"),
        **SMALL_PAGE_OPTIONS,
    )

    def simplify(df: DataFrame) -> DataFrame:
        simplified = outlines.simplify_with_fixed_points(geom, "pins", tolerance)
        return materialize_to_parquet(
            df.sortWithinPartitions(id_column).withColumn("thinned", simplified),
            **SMALL_PAGE_OPTIONS,
        )

    def collect_points(points: DataFrame, name: str) -> DataFrame:
        return points.groupBy(id_column).agg(
            collect_list(struct("ring_no", "point_no")).alias(name)
        )

    fixed_vertices = join_groups(
        vertices,
        checkpoint(_find_fixed_points(vertices)),
        ["point"],
        "n_rings",
        "left_semi",
    )
    initial = latest = simplify(
        shapes.join(collect_points(fixed_vertices, "pins"), id_column, "left")
    )
    reprocessed = initial.limit(0).withColumn("pass_no", lit(0))
    for pass_no in count(1):
        required_coords = latest.select(inline("thinned.demands"))
        required = broadcast_if_small(
            required_coords.select(
                _point(required_coords.x, required_coords.y)
            ).distinct()
        )
        if required.isEmpty():
            break
        added = collect_points(
            vertices.filter(key_range_filter(required, "point")).join(
                required, "point"
            ),
            "added",
        )
        added = broadcast_if_small(added, n_items=size("added"))
        versions = (
            initial.withColumn("pass_no", lit(0))
            .unionByName(reprocessed)
            .filter(key_range_filter(added, id_column))
        )
        affected = last_per_key(
            versions.drop("thinned").join(added, id_column), [id_column], ["pass_no"]
        )
        fixed_points = concat("added", coalesce("pins", array()))
        latest = simplify(
            affected.withColumns({"pins": fixed_points, "pass_no": lit(pass_no)}).drop(
                "added"
            )
        )
        reprocessed = reprocessed.unionByName(latest)

    final = last_per_key(reprocessed, [id_column], ["pass_no"]).drop("pass_no")
    return final.unionByName(
        initial.join(reprocessed.select(id_column), id_column, "left_anti")
    ).select(
        *layer.drop(geom).columns,
        col("thinned.geom").alias(geom),
        "n_points_in",
        col("thinned.n_points").alias("n_points_out"),
    )


def _point(x: Column, y: Column) -> Column:
    """Hash a point. The high bits depend only on its 1 km grid cell, so that nearby points sort together."""
    cell_hash = xxhash64(rint(x / 1000), rint(y / 1000))
    return (
        shiftleft(cell_hash, 40)
        .bitwiseOR(shiftrightunsigned(xxhash64(x, y), 24))
        .alias("point")
    )


def _explode_vertices(shapes: DataFrame, id_column: str, geom: str) -> DataFrame:
    """Return one row per vertex with its hash (`point`), its neighbours' hash (`between`) and direction (`ascends`).

    Hash collisions are harmless: both points are kept.
    """
    rings = shapes.withColumn(geom, outlines.decoded(geom))
    rings = rings.select(
        id_column, posexplode(flatten(col(geom).polygons)).alias("ring_no", "ring")
    )
    ring = col("ring")
    point_no = col("point_no")
    n_vertices = size("ring") - 1
    points = rings.select("*", posexplode(ring).alias("point_no", "xy")).filter(
        point_no < n_vertices
    )
    prev_point = ring[pmod(point_no - 1, n_vertices)]
    next_point = ring[point_no + 1]
    return points.select(
        id_column,
        "ring_no",
        "point_no",
        _point(col("xy")[0], col("xy")[1]),
        xxhash64(prev_point).bitwiseXOR(xxhash64(next_point)).alias("between"),
        (prev_point < next_point).alias("ascends"),
    )


def _find_fixed_points(vertices: DataFrame) -> DataFrame:
    """Find the points to preserve: junctions, and points on unshared borders, where all rings run in one direction."""
    is_junction = F.min("between") != F.max("between")
    is_unshared = F.min("ascends") == F.max("ascends")
    points = vertices.groupBy("point").agg(
        F.count("*").alias("n_rings"), (is_junction | is_unshared).alias("is_fixed")
    )
    return points.filter("is_fixed").drop("is_fixed")
