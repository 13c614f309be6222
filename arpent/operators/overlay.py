"""Point-in-polygon joins and intersection areas.

A region is the interior of a geometry under the even-odd rule. Python is used only to subdivide regions into pieces
with few edges; matching the pieces and the edge arithmetic run as native Spark joins and aggregations.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    least,
    posexplode,
    sha2,
    size,
    struct,
    try_divide,
    unhex,
    when,
)

from arpent.functions import outlines
from arpent.functions.columns import ColumnOrName, prevent_inlining
from arpent.operators.joins import broadcast_if_small, join_groups
from arpent.operators.selection import drop_missing
from arpent.operators.spatial_join import box_join
from arpent.scratch import checkpoint, materialize_to_parquet

# Smaller overlaps are slivers caused by digitizing the same boundary twice.
MIN_OVERLAP_M2 = 1.0

MAX_PIECE_POINTS = 96
# In metres. The upper limit stops a long diagonal or an outlier vertex from filling its whole bounding box with cells.
PIECE_WIDTHS = (1.0, 2048.0)


class _Edge(NamedTuple):
    """An edge of a piece. Null coordinates mark the separator between two rings."""

    x0: Column
    y0: Column
    x1: Column
    y1: Column

    @classmethod
    def of(cls, piece: str, index: Column) -> "_Edge":
        return cls(
            *(
                get(f"{piece}.{axis}", i)
                for i in (index, index + 1)
                for axis in ("xs", "ys")
            )
        )

    def rise_to(self, x: Column) -> Column:
        """Return the change in y along the edge from its start to `x`."""
        return try_divide((x - self.x0) * (self.y1 - self.y0), self.x1 - self.x0)


def deduplicate_geometries(
    df: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows that differ only by id, keeping the smallest id and dropping null geometries.

    Returns the deduplicated rows with their group size `n`, and a mapping from every id in a duplicate group to the
    retained id (`first`) and `n`. Duplicates are detected by digest to avoid grouping on full geometries.
    """
    df, attributes = drop_missing(df, "geom"), df.drop(id_column, "geom").columns
    digests = materialize_to_parquet(
        df.select(
            id_column, struct(unhex(sha2("geom", 256)), *attributes).alias("digest")
        )
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min(id_column).alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = broadcast_if_small(
        join_groups(digests, checkpoint(duplicate_groups), ["digest"], "n").drop(
            "digest"
        )
    )
    deduplicated = df.join(duplicates, id_column, "left").filter(
        coalesce("first", id_column) == col(id_column)
    )
    return deduplicated.drop("first").fillna({"n": 1}), duplicates


def subdivide_regions(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Subdivide each geometry into one row per piece, and checkpoint the result for downstream joins."""
    subdivided = layer.withColumn(
        geom, outlines.split_for_spatial_join(geom, MAX_PIECE_POINTS, PIECE_WIDTHS)
    )
    return checkpoint(subdivided.select("*", inline(geom)).drop(geom))


def points_in_regions(points: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join each point (`x`, `y`) to the regions that contain it, as columns `a.*` and `b.*`.

    Uses ray casting: a point is inside if an odd number of edges pass above it. A point on a subdivision line
    matches exactly one of the pieces.
    """
    x, y = col("a.x"), col("a.y")

    def crosses_ray(_, index):
        edge = _Edge.of("b", index)
        return ((edge.x0 <= x) != (edge.x1 <= x)) & (edge.rise_to(x) > y - edge.y0)

    boxes = points.withColumns(
        {f"{axis}{bound}": col(axis) for axis in "xy" for bound in ("min", "max")}
    )
    pairs = box_join(boxes, pieces).withColumn(
        "_n_above", prevent_inlining(size(F.filter("b.xs", crosses_ray)))
    )
    return pairs.filter(col("_n_above") % 2 == 1)


def sum_overlap_area(
    pairs: DataFrame, keys: Sequence[ColumnOrName], weight: Column | int = 1
) -> DataFrame:
    """Sum the intersection area of piece pairs from `box_join` as `overlap_m2`, grouped by `keys`.

    On a vertical line, the intersection length of two regions is a signed sum over their edge pairs: the height of
    the edge of `a` above that of `b`, positive if they run in opposite directions. Integrating it from west to east
    needs no intersection points, so the result is robust to touching or coincident boundaries.
    """
    a = _Edge.of("a", col("edge_a"))
    b = _Edge.of("b", col("edge_b"))
    spans = pairs.withColumns({"west": col("b.xmin"), "east": col("b.xmax")})
    spans = _edges_in_span(spans, "a").filter(greatest(a.y0, a.y1) > col("b.ymin"))
    spans = _edges_in_span(spans, "b").filter(greatest(a.y0, a.y1) > least(b.y0, b.y1))

    gaps = [
        (a.y0 - b.y0) + a.rise_to(col(bound)) - b.rise_to(col(bound))
        for bound in ("west", "east")
    ]
    spans = spans.withColumns({"gap_west": gaps[0], "gap_east": gaps[1]})
    low = least("gap_west", "gap_east")
    high = greatest("gap_west", "gap_east")
    # The area between the edges is a trapezium, a triangle if they cross, or zero if `a` is entirely below `b`.
    mean_gap = (
        when(low >= 0, low + high)
        .when(high > 0, high * high / (high - low))
        .otherwise(0.0)
        / 2
    )
    sign = when((a.x0 < a.x1) == (b.x0 < b.x1), -1).otherwise(1)
    area = mean_gap * (col("east") - col("west"))
    return spans.groupBy(*keys).agg(F.sum(sign * weight * area).alias("overlap_m2"))


def _edges_in_span(spans: DataFrame, piece: str) -> DataFrame:
    """Explode a piece into one row per edge overlapping (`west`, `east`), and clip that interval to the edge."""
    (x0, _, x1, _), west, east = (
        _Edge.of(piece, col(f"edge_{piece}")),
        col("west"),
        col("east"),
    )
    edges = spans.select(
        "*", posexplode(f"{piece}.xs").alias(f"edge_{piece}", f"_x_{piece}")
    )
    in_span = edges.filter(
        ((x0 < east) | (x1 < east)) & ((x0 > west) | (x1 > west)) & (x0 != x1)
    )
    return in_span.withColumns(
        {"west": greatest(west, least(x0, x1)), "east": least(east, greatest(x0, x1))}
    )
