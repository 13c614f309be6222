"""GeoJSON serialization and field extraction using Spark's JSON and variant functions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    flatten,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from arpent.functions.columns import ColumnOrName, as_column

COLLECTION_HEAD = '{"type":"FeatureCollection","features":['
COLLECTION_TAIL = "]}"

# Array nesting depth of the coordinates for each GeoJSON geometry type.
COORDINATE_DEPTH = {
    "Polygon": 3,
    "MultiPolygon": 4,
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
}

# The variant types that JSON strings and numbers are parsed to.
_JSON_TYPE_PATTERNS = {"string": "^STRING", "double": "^(BIGINT|DECIMAL|DOUBLE)"}


def to_json_object(*columns: ColumnOrName) -> Column:
    """Serialize the columns as one JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def to_geojson_geometry(decoded_geom: ColumnOrName) -> Column:
    """Serialize a struct returned by `outlines.decoded` as a GeoJSON geometry."""
    geom_type = as_column(decoded_geom)["type"]
    polygons = as_column(decoded_geom)["polygons"]
    polygon_json, multipolygon_json = (
        to_json_object(geom_type.alias("type"), coordinates.alias("coordinates"))
        for coordinates in (flatten(polygons), polygons)
    )
    return when(geom_type == "Polygon", polygon_json).when(
        geom_type == "MultiPolygon", multipolygon_json
    )


def feature_json(properties: Sequence[ColumnOrName], geometry: ColumnOrName) -> Column:
    """Build a GeoJSON Feature from property columns and a serialized geometry, which may be null."""
    return concat(
        lit('{"type":"Feature","properties":'),
        to_json_object(*properties),
        lit(',"geometry":'),
        coalesce(geometry, lit("null")),
        lit("}"),
    )


def collection_json(features: ColumnOrName) -> Column:
    """Build a GeoJSON FeatureCollection from an array of serialized features."""
    return concat(lit(COLLECTION_HEAD), array_join(features, ","), lit(COLLECTION_TAIL))


def get_feature_property(feature: Column, name: str, data_type: str) -> Column:
    """Return a `string` or `double` property of a parsed feature, or null if it is missing or of another JSON type."""
    path = f"$.properties['{name}']"
    type_matches = schema_of_variant(try_variant_get(feature, path, "variant")).rlike(
        _JSON_TYPE_PATTERNS[data_type]
    )
    return when(type_matches, try_variant_get(feature, path, data_type))


def get_feature_coordinates(feature: Column) -> Column:
    """Return the coordinates of a parsed feature, nested to MultiPolygon depth regardless of geometry type."""
    geometries = try_variant_get(feature, "$.geometry.geometries", "array<variant>")
    return coalesce(
        _extract_coordinates(feature, "$.geometry"),
        flatten(
            array_compact(
                transform(
                    geometries, lambda geometry: _extract_coordinates(geometry, "$")
                )
            )
        ),
    )


def flatten_coordinates(coordinates: ColumnOrName) -> Column:
    """Flatten the output of `get_feature_coordinates` into one array of [x, y] pairs. Never returns null."""
    rings = flatten(array_compact(coalesce(coordinates, array())))
    return F.filter(flatten(array_compact(rings)), lambda point: size(point) >= 2)


def _extract_coordinates(variant: Column, path: str) -> Column:
    geom_type = try_variant_get(variant, f"{path}.type", "string")
    cases = []
    for type_name, depth in COORDINATE_DEPTH.items():
        coordinates = try_variant_get(
            variant, f"{path}.coordinates", "array<" * depth + "double" + ">" * depth
        )
        for _ in range(depth, COORDINATE_DEPTH["MultiPolygon"]):
            coordinates = array(coordinates)
        cases.append(when(geom_type == type_name, coordinates))
    return coalesce(*cases)
