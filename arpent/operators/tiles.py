"""Split a layer into a web map tile pyramid."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    sequence,
    size,
    struct,
    when,
)

from arpent.functions import outlines
from arpent.functions.geojson import to_geojson_geometry
from arpent.functions.positions import tile_bounds, tile_x, tile_y
from arpent.kernels.lambert import ORIGIN_LAT, SEMI_MAJOR_AXIS
from arpent.scratch import materialize_to_parquet

TILE_PIXELS = 512
# Maximum number of blocks per axis that a geometry is split into in one pass.
SUBDIVISION_FACTOR = 4


def pixel_size(zoom: int) -> float:
    """Return the ground resolution in metres per pixel at the projection's latitude of origin."""
    return (
        2
        * math.pi
        * SEMI_MAJOR_AXIS
        * math.cos(math.radians(ORIGIN_LAT))
        / (TILE_PIXELS * 2**zoom)
    )


def grid_size(zoom: int) -> float:
    """Return the precision grid size in degrees: the largest power of ten that is at most a third of a pixel wide."""
    return 10.0 ** math.floor(math.log10(360 / (3 * TILE_PIXELS * 2**zoom)))


def cut_into_tiles(
    layer: DataFrame, zooms: Sequence[int], geom: str = "geom"
) -> DataFrame:
    """Return one row per feature, `zoom` and overlapping tile (`tile_x`, `tile_y`), with the clipped `geometry_json`.

    Geometries are simplified to a one-pixel tolerance once per zoom, before clipping, so their parts align at tile
    boundaries. A geometry that spans many tiles is first split into blocks of tiles. Non-empty blocks are repartitioned
    and subdivided further, so the cost scales with the tiles it overlaps rather than with its bounding box.
    """

    def simplify_for_zoom(zoom: int) -> Column:
        simplified = outlines.measure_geometry(
            outlines.web_ready(geom, pixel_size(zoom), grid_size(zoom)), keep_geom=True
        )
        return struct(
            lit(zoom).alias("zoom"),
            lit(grid_size(zoom)).alias("_grid"),
            simplified.alias("_outline"),
        )

    per_zoom = (
        layer.withColumn(geom, array(*map(simplify_for_zoom, zooms)))
        .select("*", inline(geom))
        .drop(geom)
    )
    zoom, outline = col("zoom"), col("_outline")
    first_tile = {
        "tile_x": tile_x(outline.xmin, zoom),
        "tile_y": tile_y(outline.ymax, zoom),
    }
    last_tile = {
        "_last_x": tile_x(outline.xmax, zoom),
        "_last_y": tile_y(outline.ymin, zoom),
    }
    subdivisions = [
        _subdivide_blocks(
            per_zoom.withColumns(first_tile | last_tile | {"_outline": outline.geom})
        )
    ]
    while not (blocks := subdivisions[-1].filter(isnotnull("_outline"))).isEmpty():
        blocks = blocks.repartition("zoom", "tile_x", "tile_y", "_outline")
        subdivisions.append(
            _subdivide_blocks(
                blocks.withColumn("_outline", outlines.coordinates_to_wkb("_outline"))
            )
        )
    tiles = reduce(DataFrame.unionByName, subdivisions).filter(isnull("_outline"))
    return tiles.drop("_grid", "_outline", *last_tile)


def _subdivide_blocks(blocks: DataFrame) -> DataFrame:
    """Split blocks and materialize the non-empty parts: `geometry_json` for single tiles, `_outline` for the rest."""
    for start_col, end_col in (("tile_x", "_last_x"), ("tile_y", "_last_y")):
        n_levels = floor(
            log(
                float(SUBDIVISION_FACTOR),
                greatest(col(end_col) - col(start_col), lit(1)),
            )
        )
        blocks = blocks.withColumn(
            "_step", F.pow(SUBDIVISION_FACTOR, n_levels).cast("int")
        )
        blocks = blocks.withColumn(
            start_col, explode(sequence(start_col, end_col, "_step"))
        )
        blocks = blocks.withColumn(
            end_col, least(end_col, col(start_col) + col("_step") - 1)
        ).drop("_step")

    zoom = col("zoom")
    west, _, _, north = tile_bounds(col("tile_x"), col("tile_y"), zoom)
    _, south, east, _ = tile_bounds(col("_last_x"), col("_last_y"), zoom)
    clipped_geom = outlines.decoded(
        outlines.clip_to_box("_outline", (west, south, east, north), col("_grid"))
    )
    clipped_blocks = blocks.withColumn("_shape", clipped_geom).filter(
        size("_shape.polygons") > 0
    )
    is_tile = (col("tile_x") == col("_last_x")) & (col("tile_y") == col("_last_y"))
    output_cols = {
        "geometry_json": when(is_tile, to_geojson_geometry("_shape")),
        "_outline": when(~is_tile, col("_shape.polygons")),
    }
    return materialize_to_parquet(
        clipped_blocks.withColumns(output_cols).drop("_shape")
    )
