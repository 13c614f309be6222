"""Nearest-neighbour join between two layers, with no distance limit.

Targets are indexed in a grid pyramid, where each cell stores its targets' bounding box and a representative point.
Each shape traverses the pyramid top-down, with one join per level. The nearest representative point gives an upper
bound on the distance, and cells beyond it are pruned. Exact edge distances are computed only for the remaining targets.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    flatten,
    floor,
    greatest,
    hypot,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from arpent.functions import outlines
from arpent.functions.columns import prevent_inlining
from arpent.functions.positions import BBOX_FIELDS, bbox_center
from arpent.operators.joins import broadcast_if_small
from arpent.scratch import materialize_to_parquet
from arpent.session import run_concurrently

LEAF_SIDE = 256.0
# Each cell spans 2 ** LEVEL_BITS child cells along each axis.
LEVEL_BITS = 2
TIE_TOLERANCE_METRES = 1e-6


class _Edge(NamedTuple):
    """An edge as four top-level columns, for which Spark generates much less code than for struct fields."""

    x0: Column
    y0: Column
    x1: Column
    y1: Column

    @classmethod
    def names(cls, side: str) -> list[str]:
        return [f"{side}_{field}" for field in cls._fields]


def nearest_shapes(
    layer: DataFrame, id_column: str, targets: DataFrame, target_id: str
) -> DataFrame:
    """For each row whose `geom` has a ring, return its id, the nearest target's attributes and `distance_m`.

    A shape includes its boundary and its interior (even-odd rule), so shapes that touch or overlap have distance 0.
    Targets within a micrometre of the minimum distance count as ties, which are broken by the smallest id.
    """
    target_struct = struct(target_id, *targets.drop(target_id, "geom").columns).alias(
        "target"
    )
    shapes, targets = run_concurrently(
        layer.sparkSession,
        lambda: _with_edges(layer.select(id_column, "geom"), "a"),
        lambda: _with_edges(targets.select(target_struct, "geom"), "b"),
    )
    pairs = _candidate_pairs(shapes, id_column, targets)
    # Pairs are small but expensive to process, so adaptive query execution must not coalesce these partitions.
    n_partitions = int(layer.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        pairs.join(targets, "target")
        .repartition(n_partitions, id_column)
        .join(shapes, id_column)
    )

    a, b = col("a"), col("b")
    overlaps = when(
        _box_distance(a.box, b.box) == 0, _contains_ring(a, b) | _contains_ring(b, a)
    ).otherwise(False)
    pairs = pairs.withColumn("overlaps", prevent_inlining(overlaps))
    candidate_edges = F.filter(
        b.edges, lambda edge: _box_distance(a.box, _edge_bbox(edge)) <= col("reach")
    )
    pairs = pairs.select(
        "*",
        inline_outer(when(~col("overlaps"), candidate_edges)).alias(*_Edge.names("b")),
    )
    pairs = pairs.select(
        "*", inline_outer(when(isnotnull("b_x0"), a.edges)).alias(*_Edge.names("a"))
    )
    edges = (_Edge(*map(col, _Edge.names(side))) for side in "ab")
    squared_distance = when(col("overlaps"), 0.0).otherwise(_squared_distance(*edges))
    distances = pairs.groupBy(id_column, "target").agg(
        sqrt(F.min(squared_distance)).alias("distance")
    )

    distances = distances.withColumn(
        "distance_m", F.min("distance").over(Window.partitionBy(id_column))
    )
    ties = distances.filter(
        col("distance") <= col("distance_m") + TIE_TOLERANCE_METRES
    ).groupBy(id_column, "distance_m")
    return ties.agg(F.min("target").alias("target")).select(
        id_column, "target.*", "distance_m"
    )


def _with_edges(df: DataFrame, output_column: str) -> DataFrame:
    """Materialize each geometry as a struct of its bounding `box`, ring start points (`starts`) and `edges`."""

    def build_edges(ring: Column) -> Column:
        def build_edge(end: Column, index: Column) -> Column:
            start = ring[index]
            return struct(
                start[0].alias("x0"),
                start[1].alias("y0"),
                end[0].alias("x1"),
                end[1].alias("y1"),
            )

        return transform(F.slice(ring, 2, size(ring)), build_edge)

    decoded = df.withColumns(
        {"_bounds": outlines.measure_geometry("geom"), "geom": outlines.decoded("geom")}
    )
    rings = flatten("geom.polygons")
    box = struct(*(col("_bounds")[field].alias(field) for field in BBOX_FIELDS))
    starts = transform(
        rings, lambda ring: struct(ring[0][0].alias("x"), ring[0][1].alias("y"))
    )
    shape = struct(
        box.alias("box"),
        starts.alias("starts"),
        flatten(transform(rings, build_edges)).alias("edges"),
    )
    return materialize_to_parquet(
        decoded.filter("_bounds.n_rings > 0").select(
            *df.drop("geom").columns, shape.alias(output_column)
        )
    )


def _build_pyramid(targets: DataFrame) -> list[DataFrame]:
    """Build the index levels, coarsest first. Each row has a `box`, a `point`, a `cell` or `target`, and a `parent`."""
    x, y = (floor(coordinate / LEAF_SIDE) for coordinate in bbox_center("b.box"))
    parent = struct(x.alias("x"), y.alias("y")).alias("parent")
    levels = [
        broadcast_if_small(
            targets.select("target", "b.box", col("b.starts")[0].alias("point"), parent)
        )
    ]
    box = struct(
        *(
            (F.min if "min" in field else F.max)(f"box.{field}").alias(field)
            for field in BBOX_FIELDS
        )
    ).alias("box")
    parent = struct(
        *(shiftright(f"cell.{axis}", LEVEL_BITS).alias(axis) for axis in "xy")
    )
    while levels[-1].count() > 4**LEVEL_BITS:
        cells = (
            levels[-1]
            .groupBy(col("parent").alias("cell"))
            .agg(box, F.min("point").alias("point"))
        )
        levels.append(broadcast_if_small(cells.withColumn("parent", parent)))
    return levels[::-1]


def _candidate_pairs(
    shapes: DataFrame, id_column: str, targets: DataFrame
) -> DataFrame:
    """Return candidate (id, `target`) pairs with `reach`, an upper bound on the distance to the nearest target."""
    top_level, *lower_levels = _build_pyramid(targets)
    query_columns = [id_column, "own_box", "own_point"]
    point_distance = hypot(
        col("point.x") - col("own_point.x"), col("point.y") - col("own_point.y")
    )
    upper_bound = (
        F.min(point_distance).over(Window.partitionBy(id_column))
        + 2 * TIE_TOLERANCE_METRES
    )

    def prune(candidates: DataFrame) -> DataFrame:
        return candidates.withColumn("reach", upper_bound).filter(
            _box_distance(col("own_box"), col("box")) <= col("reach")
        )

    frontier = shapes.select(id_column, "a.box", col("a.starts")[0]).toDF(
        *query_columns
    )
    frontier = prune(
        frontier.select(
            "*",
            inline(top_level.agg(collect_list(struct(*top_level.columns))).scalar()),
        )
    )
    for level in lower_levels:
        frontier = prune(
            frontier.select(*query_columns, col("cell").alias("parent")).join(
                level, "parent"
            )
        )
    return frontier.select(id_column, "target", "reach")


def _edge_bbox(edge: Column | _Edge) -> dict[str, Column]:
    endpoints = {"x": (edge.x0, edge.x1), "y": (edge.y0, edge.y1)}
    return {
        field: (least if "min" in field else greatest)(*endpoints[field[0]])
        for field in BBOX_FIELDS
    }


def _box_distance(a: Column, b: Column | dict[str, Column]) -> Column:
    gaps = (
        greatest(a[low] - b[high], b[low] - a[high], lit(0.0))
        for low, high in zip(BBOX_FIELDS[:2], BBOX_FIELDS[2:])
    )
    return hypot(*gaps)


def _contains_ring(shape: Column, other: Column) -> Column:
    """Check whether `shape` contains the start point of any ring of `other`.

    Shapes whose edges do not intersect overlap only if one contains a whole ring of the other, so one point suffices.
    """

    def is_inside(point: Column) -> Column:
        def crosses_ray(edge: Column) -> Column:
            spans_x = (edge.x0 <= point.x) != (edge.x1 <= point.x)
            return spans_x & (
                (_orientation(edge, point.x, point.y) < 0) == (edge.x0 < edge.x1)
            )

        return size(F.filter(shape.edges, crosses_ray)) % 2 == 1

    return exists(other.starts, is_inside)


def _orientation(edge: Column | _Edge, x: Column, y: Column) -> Column:
    """Return the 2D cross product, which is positive if the point is to the left of the edge."""
    return (edge.x1 - edge.x0) * (y - edge.y0) - (edge.y1 - edge.y0) * (x - edge.x0)


def _squared_distance(a: _Edge, b: _Edge) -> Column:
    """Return 0 if the edges cross, otherwise the minimum squared distance from either start point to the other edge.

    End points are skipped because each is the start point of the next edge in its ring.
    """

    def straddles(edge: _Edge, other: _Edge) -> Column:
        return (
            _orientation(edge, other.x0, other.y0)
            * _orientation(edge, other.x1, other.y1)
            < 0
        )

    def squared_distance_from_start(edge: _Edge, other: _Edge) -> Column:
        x = edge.x0 - other.x0
        y = edge.y0 - other.y0
        dx = other.x1 - other.x0
        dy = other.y1 - other.y0
        fraction = least(
            greatest(try_divide(x * dx + y * dy, dx * dx + dy * dy), lit(0.0)), lit(1.0)
        )
        return F.pow(x - fraction * dx, 2) + F.pow(y - fraction * dy, 2)

    # Also check bounding boxes: rounding errors can make distant collinear edges appear to straddle each other.
    crosses = (
        straddles(a, b)
        & straddles(b, a)
        & (_box_distance(_edge_bbox(a), _edge_bbox(b)) == 0)
    )
    return when(crosses, 0.0).otherwise(
        least(squared_distance_from_start(a, b), squared_distance_from_start(b, a))
    )
