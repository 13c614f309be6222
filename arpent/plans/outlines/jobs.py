"""Job entry points for per-geometry transformations and audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from arpent.functions import outlines
from arpent.functions.geojson import feature_json
from arpent.functions.outlines import WEB_GRID_SIZE, WEB_TOLERANCE
from arpent.functions.positions import BBOX_FIELDS, bbox_center
from arpent.operators import geometry
from arpent.operators.selection import project_layer
from arpent.plans.outlines import audits
from arpent.plans.vocabulary import PARCEL_COLUMNS, LayerColumns, for_each_layer
from arpent.scratch import output_path
from arpent.sources.tables import load, load_layers, write_table

# Initial map viewport as (west, south, east, north).
DEFAULT_BBOX = (1.5629901, 50.0198391, 3.188217, 51.0068167)


def decode_geometry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode parcel geometries into one row per vertex, for use in plain SQL.

    Geometries that cannot be parsed are recorded in the `unreadable_outlines` table with the failure reason.
    """
    parcels = load(spark, data_dir, "parcels").select("parcel_id", "geom")
    write_table(
        geometry.filter_invalid_geometries(parcels),
        output_path(spark, out_dir, "unreadable_outlines"),
    )
    return geometry.decode_geometry(parcels)


def measure_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each land-cover polygon's area and compare it with the stored value.

    A difference of more than 1 square metre plus 1% is a mismatch.
    """
    return audits.area_check(load(spark, data_dir, "land_cover"), "polygon_id")


def locate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's bounding box centre, in metres and in degrees.

    This is a cheap way to plot parcels because it needs neither the geometry column nor a Python UDF.
    """
    x, y = bbox_center("bbox")
    return geometry.add_lon_lat(
        project_layer(
            load(spark, data_dir, "parcels"), {"x": x, "y": y}, keep=["parcel_id"]
        )
    )


def geometry_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each geometry as missing, unreadable, empty, invalid or valid, with the failure reason.

    Validity follows OGC Simple Features, which most geometry tools assume.
    """

    def validate_layer(layer: DataFrame, columns: LayerColumns) -> DataFrame:
        validated = layer.withColumn("finding", outlines.validate_geometry("geom"))
        return validated.select(col(columns.id).alias("feature_id"), "finding.*")

    return for_each_layer(load_layers(spark, data_dir, spread=True), validate_layer)


def reproject_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the land cover from Lambert-93 (metres) to WGS 84 (degrees).

    Geometries are otherwise unchanged. The result includes their new bounds.
    """
    cover = geometry.reproject_layer(load(spark, data_dir, "land_cover"))
    return cover.select(
        "polygon_id", "geom", "result.n_points", *_compass_bounds("result")
    )


def repair_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid land-cover geometries, leaving valid ones byte-identical.

    Bow ties are split into two polygons, spikes are removed, and overlaps between parts become holes.
    """
    cover = geometry.repair_layer(load(spark, data_dir, "land_cover", spread=True))
    return cover.select(
        "polygon_id", "was_valid", "geom", col("result.area").alias("area_m2")
    )


def simplify_layer(
    spark: SparkSession, data_dir: str, tolerance: float = WEB_TOLERANCE
) -> DataFrame:
    """Simplify land-cover geometries with the given `tolerance` in metres.

    Validity is preserved, but each geometry is simplified independently. Use `simplify_shared_borders` to keep
    adjacent polygons aligned.
    """
    cover = geometry.simplify_layer(
        load(spark, data_dir, "land_cover", spread=True), tolerance=tolerance
    )
    return cover.select("polygon_id", "geom", "result.n_rings", *_point_counts())


def snap_layer(
    spark: SparkSession, data_dir: str, grid: float = WEB_GRID_SIZE
) -> DataFrame:
    """Reproject parcel geometries to degrees and snap them to `grid` to shorten the serialized coordinates.

    Geometries that snapping invalidates are repaired, and collapsed parts are dropped.
    """
    parcels = geometry.snap_layer(
        load(spark, data_dir, "parcels", spread=True), grid=grid, in_degrees=True
    )
    return parcels.select("parcel_id", "geom", *_point_counts())


def prepare_for_web(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = WEB_TOLERANCE,
    grid: float = WEB_GRID_SIZE,
) -> DataFrame:
    """Run the land cover through the pipeline shared by all exports and return the geometries as WKB.

    The pipeline simplifies, repairs, reprojects to degrees, snaps to the grid and repairs again.
    """
    cover = geometry.prepare_for_web(
        load(spark, data_dir, "land_cover", spread=True), tolerance=tolerance, grid=grid
    )
    return cover.select("polygon_id", "geom", *_point_counts())


def geometry_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each parcel as a GeoJSON Feature, at full resolution and in its source CRS.

    Missing or unreadable geometries are serialized as null.
    """
    parcels = geometry.geometry_json(
        load(spark, data_dir, "parcels").withColumns(PARCEL_COLUMNS.properties())
    )
    feature = feature_json(["k", "s"], "geometry_json")
    return parcels.select(
        "parcel_id", "k", "s", "geometry_type", feature.alias("feature_json")
    )


def viewport_parcels(
    spark: SparkSession, data_dir: str, window: Sequence[float] = DEFAULT_BBOX
) -> DataFrame:
    """Return the parcels whose bounding box intersects the viewport `window` (west, south, east, north).

    Bounds are computed from the geometries because the stored bounding boxes may be wrong.
    """
    west, south, east, north = window
    bbox = col("box")
    parcels = load(spark, data_dir, "parcels").withColumn(
        "box", outlines.measure_geometry(outlines.reproject_geometry("geom"))
    )
    in_view = parcels.filter(
        (bbox.xmin <= east)
        & (bbox.xmax >= west)
        & (bbox.ymin <= north)
        & (bbox.ymax >= south)
    )
    return in_view.select(
        "parcel_id", "code_cultu", "nom_officiel", *_compass_bounds("box")
    )


def duplicate_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parcels with identical geometry, regardless of vertex order or encoding.

    Duplicates are double-counted in all statistics. `codes_differ` flags those that also have conflicting codes.
    """
    return audits.duplicate_parcels(load(spark, data_dir, "parcels", spread=True))


def web_export_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the vertex reduction and area loss from preparing parcels for the web, per commune.

    Use this to check whether the tolerance is too coarse for a region with small parcels.
    """
    return audits.web_export_loss(load(spark, data_dir, "parcels", spread=True))


def simplify_to_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each commune's smallest tolerance (10 to 160 m) that reduces its land cover to 30% of its vertices.

    `fits` is false if the vertex budget is exceeded even at the largest tolerance.
    """
    return audits.simplify_to_budget(load(spark, data_dir, "land_cover", spread=True))


def _point_counts() -> list[Column]:
    return [
        col("source.n_points").alias("n_points_in"),
        col("result.n_points").alias("n_points_out"),
    ]


def _compass_bounds(bbox_col: str) -> list[Column]:
    return [
        col(bbox_col)[field].alias(name)
        for field, name in zip(BBOX_FIELDS, ("west", "south", "east", "north"))
    ]
