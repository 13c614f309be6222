"""Parse GeoJSON FeatureCollections into DataFrames with one row per feature."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from arpent.functions.geojson import (
    flatten_coordinates,
    get_feature_coordinates,
    get_feature_property,
)
from arpent.sources.tables import write_table

# Feature properties of published maps: class code, land use code and area in hectares.
MAP_PROPERTIES = {"k": "string", "u": "string", "s": "double"}

_GEOMETRY_MEMBERS = ("type", "coordinates", "geometries")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_collections(
    files_df: DataFrame,
    json_col: str = "geojson",
    properties: Iterable[str] = MAP_PROPERTIES,
) -> DataFrame:
    """Add the parsed `features` of each valid collection, or the `reason` that parsing failed.

    Features are parsed as variants because the nesting depth of their coordinates depends on the geometry type.
    Variants do not allow duplicate keys, so a file that fails is reparsed and the affected features are rebuilt from
    their geometry and `properties`.
    """
    parsed = col("_parsed")
    fallback = col("_again")
    rebuilt = transform(
        fallback.features,
        lambda x: coalesce(try_parse_json(x), _normalize_feature(x, properties)),
    )
    reason = (
        when(isnull(json_col), "the file is missing")
        .when(isnotnull("features"), None)
        .when(fallback.is_complete, "not a FeatureCollection with a features array")
        .otherwise("not one complete JSON object")
    )
    return (
        files_df.withColumn("_parsed", explode(_parse_collection(json_col, "variant")))
        .withColumn(
            "_again",
            explode_outer(
                when(parsed.features.isNull(), _parse_collection(json_col, "string"))
            ),
        )
        .withColumn("features", coalesce(parsed.features, rebuilt))
        .withColumn("reason", reason)
        .drop("_parsed", "_again")
    )


def explode_features(
    collections_df: DataFrame, properties: Mapping[str, str] = MAP_PROPERTIES
) -> DataFrame:
    """Explode the output of `parse_collections` into one row per feature.

    Adds `feature_no`, the property columns, `geometry_type` and `coordinates`.
    """
    features_df = collections_df.select(
        "*", posexplode("features").alias("feature_no", "feature")
    )
    numbered_df = features_df.drop("features", "reason").withColumn(
        "feature_no", col("feature_no") + 1
    )
    return unpack_features(numbered_df, properties)


def unpack_features(
    features_df: DataFrame, properties: Mapping[str, str] = MAP_PROPERTIES
) -> DataFrame:
    """Replace the `feature` variant column with typed columns."""
    feature = col("feature")
    return features_df.withColumns(
        {
            **{
                name: get_feature_property(feature, name, data_type)
                for name, data_type in properties.items()
            },
            "geometry_type": try_variant_get(feature, "$.geometry.type", "string"),
            "coordinates": get_feature_coordinates(feature),
        }
    ).drop("feature")


def ingest_features(
    files_df: DataFrame, path: str, json_col: str = "geojson"
) -> DataFrame:
    """Write the parsed features, with `n_points`, to the `part=table` partition and invalid files to `part=quarantine`.

    A single write produces both partitions, so each file is parsed once. Returns the written features.
    """
    is_invalid = isnotnull("reason")
    collections_df = parse_collections(files_df, json_col).withColumn(
        json_col, when(is_invalid, col(json_col))
    )
    df = collections_df.select(
        "*", posexplode_outer("features").alias("feature_no", "feature")
    ).drop("features")
    df = unpack_features(df.filter(is_invalid | isnotnull("feature_no"))).withColumns(
        {
            "feature_no": col("feature_no") + 1,
            "n_points": size(flatten_coordinates("coordinates")),
            "part": when(is_invalid, "quarantine").otherwise("table"),
        }
    )
    return (
        write_table(df, path, ["part"])
        .filter(col("part") == "table")
        .drop("part", "reason", json_col)
    )


def read_collections(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Recursively read the `.geojson` files at a path, returning each one's `file` name and `geojson` text."""
    raw_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.geojson", recursiveFileLookup=True
    )
    return raw_df.select(
        col("_metadata.file_name").alias("file"), col("value").alias("geojson")
    )


def read_features(
    spark: SparkSession,
    path: str | list[str],
    properties: Mapping[str, str] = MAP_PROPERTIES,
) -> DataFrame:
    """Recursively read features from the `.geojson` files at a path, skipping invalid files."""
    collections_df = parse_collections(
        read_collections(spark, path), properties=properties
    )
    return explode_features(collections_df.drop("geojson"), properties)


def _parse_collection(json_col: str, feature_type: str) -> Column:
    """Parse JSON into a one-element array of structs with `is_complete` and, for a FeatureCollection, its `features`.

    Spark ignores trailing content after a JSON value. To detect it, the input must parse as the only element between
    two sentinels. The sentinels contain the input's own hash, so the input cannot forge them.
    """
    digest = F.hex(xxhash64(json_col))
    sentinel = format_string('{"type":"%s"}', digest)
    wrapped = concat(
        lit('{"parts":['), sentinel, lit(","), json_col, lit(","), sentinel, lit("]}")
    )
    schema = f"parts array<struct<type string, features array<{feature_type}>>>, fault string"

    def unwrap(parsed: Column) -> Column:
        first, body, last = (get(parsed.parts, i) for i in range(3))
        is_complete = (
            (size(parsed.parts) == 3)
            & (first["type"] == digest)
            & (last["type"] == first["type"])
        )
        is_collection = (
            is_complete & parsed.fault.isNull() & (body["type"] == "FeatureCollection")
        )
        return struct(
            is_complete.alias("is_complete"),
            when(is_collection, body.features).alias("features"),
        )

    return transform(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap)


def _normalize_feature(feature: Column, properties: Iterable[str]) -> Column:
    """Convert a feature's JSON to a variant with only the required members. Duplicate keys keep their last value."""
    members = from_json(feature, "properties string, geometry string")
    required_keys = {"properties": properties, "geometry": _GEOMETRY_MEMBERS}
    schemas = {
        name: ", ".join(f"`{key}` variant" for key in keys)
        for name, keys in required_keys.items()
        if keys
    }
    return to_variant_object(
        struct(
            *(from_json(members[name], schemas[name]).alias(name) for name in schemas)
        )
    )
