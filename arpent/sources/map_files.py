"""Read and write GeoJSON layers for web maps, as a single file or one file per zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, parse_json

from arpent.sources.documents import (
    FEATURE_COLLECTION,
    read_items,
    write_document,
    write_documents,
)
from arpent.sources.features import unpack_features
from arpent.sources.indexes import look_up

SUFFIX = ".geojson"


def write_geojson(df: DataFrame, path: str, json_col: str = "feature_json") -> None:
    """Publish serialized features as a single FeatureCollection."""
    write_document(df.select(col(json_col).alias("item")), path, FEATURE_COLLECTION)


def write_geojson_by_zone(
    df: DataFrame, folder: str, slug_col: str = "slug", json_col: str = "feature_json"
) -> None:
    """Write serialized features to one `<slug>.geojson` FeatureCollection per zone. `df` must be sorted by zone."""
    items_df = df.select(
        concat(slug_col, lit(SUFFIX)).alias("file"), col(json_col).alias("item")
    )
    write_documents(items_df, folder, FEATURE_COLLECTION)


def read_zone(spark: SparkSession, folder: str, zone_name: str) -> DataFrame:
    """Look up a zone in an export's index and read its features. Returns an empty DataFrame if the zone has no file.

    Each feature is on its own line, so a large file can be split across tasks.
    """
    slug = look_up(spark, folder, zone_name)
    items_df = read_items(
        spark, [f"{folder}/{slug}{SUFFIX}"] if slug else [], FEATURE_COLLECTION
    )
    return unpack_features(items_df.select(parse_json("item").alias("feature")))
