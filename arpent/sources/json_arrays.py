"""Read and write results as JSON arrays of objects, the format in which web pages load their statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.types import StructType

from arpent.functions.geojson import to_json_object
from arpent.sources.documents import JSON_ARRAY, read_items, write_document


def write_json_array(df: DataFrame, path: str) -> DataFrame:
    """Publish `df` as a single JSON array, preserving row order and nulls, and return the rows read back from it."""
    write_document(
        df.select(to_json_object(*df.columns).alias("item")), path, JSON_ARRAY
    )
    return read_json_array(df.sparkSession, path, df.schema, line_per_object=True)


def read_json_array(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    line_per_object: bool = False,
) -> DataFrame:
    """Read a JSON array file, or a directory of them, into one row per object.

    Arrays written by this module have one object per line. Set `line_per_object` to split such a file across tasks.
    """
    if not line_per_object:
        return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    items_df = read_items(spark, path, JSON_ARRAY)
    return items_df.select(
        from_json("item", schema, {"mode": "FAILFAST"}).alias("row")
    ).select("row.*")
