"""Row-wise geometry operators. None of them causes a shuffle.

Operators that modify geometries replace the geometry column and add two `outlines.measure_geometry` structs, `source`
and `result`, which describe the geometry before and after.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, posexplode

from arpent.functions import outlines
from arpent.functions.columns import as_column
from arpent.functions.geojson import to_geojson_geometry
from arpent.functions.outlines import LAMBERT_93, WEB_GRID_SIZE, WEB_TOLERANCE, WGS_84
from arpent.functions.positions import to_lon_lat


def flag_invalid_geometries(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Add each geometry's parse error as `reason`; null if the geometry is parseable or null."""
    return df.withColumn("reason", outlines.get_parse_error(geom))


def filter_valid_geometries(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Return the rows with a parseable geometry."""
    return (
        flag_invalid_geometries(df.filter(isnotnull(geom)), geom)
        .filter(isnull("reason"))
        .drop("reason")
    )


def filter_invalid_geometries(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Return the rows whose geometry is non-null but cannot be parsed, with the `reason`."""
    return flag_invalid_geometries(df, geom).filter(isnotnull("reason"))


def decode_geometry(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Explode each geometry into one row per point: `polygon_no`, `ring_no`, `point_no`, `geometry_type`, `x`, `y`."""
    points = (
        df.withColumn("_shape", outlines.decoded(geom))
        .withColumn("geometry_type", col("_shape.type"))
        .select("*", posexplode("_shape.polygons").alias("polygon_no", "_polygon"))
        .select("*", posexplode("_polygon").alias("ring_no", "_ring"))
        .select("*", posexplode("_ring").alias("point_no", "_point"))
    )
    return points.select(
        *df.drop(geom).columns,
        *(
            (col(name) + 1).alias(name)
            for name in ("polygon_no", "ring_no", "point_no")
        ),
        "geometry_type",
        col("_point")[0].alias("x"),
        col("_point")[1].alias("y"),
    )


def measure_area(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Add `measured_m2`, the planar area of the shells minus that of the holes."""
    return df.withColumn("measured_m2", outlines.measure_geometry(geom).area)


def add_lon_lat(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Add the `lon` and `lat` of a Lambert-93 point."""
    return df.withColumns(dict(zip(("lon", "lat"), to_lon_lat(x, y))))


def geometry_json(
    df: DataFrame, geom: Column | str = "geom", is_decoded: bool = False
) -> DataFrame:
    """Add each geometry's `geometry_type` and its GeoJSON string, `geometry_json`.

    The input is WKB or, with `is_decoded`, the output of `outlines.decoded`.
    """
    shape = as_column(geom) if is_decoded else outlines.decoded(geom)
    columns = {
        "geometry_type": col("_shape.type"),
        "geometry_json": to_geojson_geometry("_shape"),
    }
    return df.withColumn("_shape", shape).withColumns(columns).drop("_shape")


def reproject_layer(
    df: DataFrame,
    geom: str = "geom",
    source_crs: str = LAMBERT_93,
    target_crs: str = WGS_84,
) -> DataFrame:
    """Reproject every point, preserving the structure of each geometry."""
    return _transform_geometry(
        df, geom, outlines.reproject_geometry(geom, source_crs, target_crs)
    )


def simplify_layer(
    df: DataFrame, geom: str = "geom", tolerance: float = WEB_TOLERANCE
) -> DataFrame:
    """Simplify each geometry. Valid geometries stay valid."""
    return _transform_geometry(df, geom, outlines.simplify_geometry(geom, tolerance))


def repair_layer(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Make every geometry valid, and add `was_valid`."""
    repaired = _transform_geometry(
        df.withColumn("_stored", col(geom)), geom, outlines.repair_geometry(geom)
    )
    return repaired.withColumn("was_valid", col(geom) == col("_stored")).drop("_stored")


def snap_layer(
    df: DataFrame,
    geom: str = "geom",
    grid: float = WEB_GRID_SIZE,
    in_degrees: bool = False,
) -> DataFrame:
    """Snap each geometry to a grid, preserving validity. With `in_degrees`, reproject it to degrees first."""
    return _transform_geometry(
        df,
        geom,
        outlines.snap_to_grid(
            outlines.reproject_geometry(geom) if in_degrees else geom, grid
        ),
    )


def prepare_for_web(
    df: DataFrame,
    geom: str = "geom",
    tolerance: float = WEB_TOLERANCE,
    grid: float = WEB_GRID_SIZE,
) -> DataFrame:
    """Simplify, repair, reproject to degrees and snap each geometry, dropping rows where it is null or unparseable."""
    prepared = _transform_geometry(
        df.filter(isnotnull(geom)), geom, outlines.web_ready(geom, tolerance, grid)
    )
    return prepared.filter(isnotnull(geom))


def _transform_geometry(df: DataFrame, geom: str, result: Column) -> DataFrame:
    measurements = {
        "source": outlines.measure_geometry(geom),
        "result": outlines.measure_geometry(result, keep_geom=True),
    }
    output_columns = {
        geom: col("result.geom"),
        "result": col("result").dropFields("geom"),
    }
    return df.withColumns(measurements).withColumns(output_columns)
