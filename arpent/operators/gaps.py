"""Gap detection: areas that a layer's regions enclose but do not cover.

The layer is divided into square tiles. Subtracting a tile's union from the tile gives its uncovered polygons, and each
run of empty tiles adds one more. Polygons that share part of a tile border are grouped into connected components.
Components that reach the edge of the grid are the exterior, which is never dissolved; each of the others is dissolved
into one gap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    rint,
    sequence,
    struct,
    when,
)

from arpent.functions import outlines
from arpent.functions.positions import BBOX_FIELDS, spatial_sort_keys
from arpent.operators.dissolve import dissolve
from arpent.operators.graphs import connected_components
from arpent.operators.joins import broadcast_if_small
from arpent.scratch import materialize_to_parquet

TILE_SIDE = 4096.0
# Keep tile borders off the centimetre grid that geometries are traced on.
TILE_OFFSET = 0.0047
PRECISION = 1e-6


def enclosed_gaps(
    layer: DataFrame, min_area: float, tile_side: float = TILE_SIDE
) -> DataFrame:
    """Return the `geom`, `area_m2` and bounds of each gap of at least `min_area`.

    Gaps that touch only at points are separate.
    """
    unions = materialize_to_parquet(_tile_unions(layer, tile_side))
    blocks = unions.select(
        "tile_y", col("tile_x").alias("first"), col("tile_x").alias("last"), "geom"
    )
    blocks = blocks.withColumn("is_open", lit(False)).unionByName(
        _empty_tile_runs(unions), allowMissingColumns=True
    )
    bounds = (col("first"), col("tile_y"), col("last") + 1, col("tile_y") + 1)
    uncovered = blocks.withColumn(
        "geom",
        outlines.subtract_from_box(
            "geom", [line * tile_side + TILE_OFFSET for line in bounds]
        ),
    )
    polygons = uncovered.select("is_open", explode("geom").alias("geom"))
    polygons = materialize_to_parquet(
        polygons.withColumn("node", monotonically_increasing_id())
    )

    polygons = polygons.join(
        connected_components(_border_links(polygons, tile_side)), "node", "left"
    )
    polygons = materialize_to_parquet(
        polygons.withColumn("component", coalesce("component", "node"))
    )
    exterior_components = broadcast_if_small(
        polygons.filter("is_open").select("component").distinct()
    )
    gaps = dissolve(
        polygons.join(exterior_components, "component", "left_anti"),
        ["component"],
        ["node"],
    )
    gaps = gaps.filter(col("area_m2") >= min_area).withColumn(
        "bounds", outlines.measure_geometry("geom")
    )
    return gaps.select("geom", "area_m2", *(f"bounds.{field}" for field in BBOX_FIELDS))


def _to_tile_units(coordinate: str, tile_side: float) -> Column:
    return (col(coordinate) - TILE_OFFSET) / tile_side


def _tile_unions(layer: DataFrame, tile_side: float) -> DataFrame:
    """Union the regions that intersect each tile. Large ones are subdivided first, so each part spans few tiles."""
    parts = layer.withColumn(
        "geom", outlines.subdivide_geometry("geom", tile_side)
    ).select(inline("geom"))
    for axis in "xy":
        first, last = (
            floor(_to_tile_units(f"{axis}{bound}", tile_side))
            for bound in ("min", "max")
        )
        parts = parts.withColumn(f"tile_{axis}", explode(sequence(first, last)))
    parts = materialize_to_parquet(
        parts.withColumn("part", monotonically_increasing_id())
    )
    return dissolve(
        parts,
        ["tile_x", "tile_y"],
        [*spatial_sort_keys(col("xmin"), col("ymin")), "part"],
    )


def _empty_tile_runs(tiles: DataFrame) -> DataFrame:
    """Return the runs of empty tiles in each grid row, from `first` to `last`.

    The grid is padded by one tile, and runs that reach the padding are flagged `is_open`.
    """
    west, east = tiles.agg(F.min("tile_x") - 1, F.max("tile_x") + 1).first()
    grid_rows = tiles.select(
        explode(sequence(col("tile_y") - 1, col("tile_y") + 1)).alias("tile_y")
    ).distinct()
    stops = tiles.select("tile_y", "tile_x").union(
        grid_rows.withColumn("tile_x", lit(east).cast("long") + 1)
    )
    prev_x = lag("tile_x").over(Window.partitionBy("tile_y").orderBy("tile_x"))
    runs = stops.select(
        "tile_y",
        coalesce(prev_x + 1, lit(west)).alias("first"),
        (stops.tile_x - 1).alias("last"),
    )
    return runs.filter("first <= last").withColumn(
        "is_open", (col("first") == west) | (col("last") == east)
    )


def _border_links(polygons: DataFrame, tile_side: float) -> DataFrame:
    """Link each polygon on a grid line to the preceding one with the highest endpoint, if their intervals overlap."""
    segments = polygons.withColumn("geom", outlines.segments("geom")).select(
        "node", inline("geom")
    )

    def to_interval(axis: str, along_axis: str) -> Column:
        line = rint(_to_tile_units(f"{axis}0", tile_side))
        distance = (
            greatest(
                *(
                    F.abs(_to_tile_units(f"{axis}{end}", tile_side) - line)
                    for end in "01"
                )
            )
            * tile_side
        )
        endpoints = least(f"{along_axis}0", f"{along_axis}1").alias("low"), greatest(
            f"{along_axis}0", f"{along_axis}1"
        ).alias("high")
        grid_line = lit(axis).alias("axis"), line.cast("long").alias("line")
        return when(distance < PRECISION, struct(*grid_line, *endpoints))

    intervals = segments.select(
        "node",
        inline(array_compact(array(to_interval("x", "y"), to_interval("y", "x")))),
    )
    window = (
        Window.partitionBy("axis", "line")
        .orderBy("low", "node")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn(
        "farthest", F.max(struct("high", "node")).over(window)
    )
    overlap = least("high", "farthest.high") - col("low")
    links = intervals.filter(isnotnull("farthest") & (overlap > PRECISION))
    return materialize_to_parquet(
        links.select(col("farthest.node").alias("a"), col("node").alias("b"))
    )
