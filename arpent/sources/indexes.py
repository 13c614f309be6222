"""Directory index files: JSON objects that map each zone name to its file's location or metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode,
    from_json,
    length,
    lit,
    substring,
    to_json,
)

from arpent.functions.columns import ColumnOrName
from arpent.sources import folders
from arpent.sources.documents import JSON_OBJECT, read_items, write_documents

INDEX_FILE = "index.json"


def write_index(
    zones_df: DataFrame,
    folder: str,
    key_col: str,
    value_col: ColumnOrName,
    name: str = INDEX_FILE,
) -> None:
    """Write one index entry per row, sorted by key. Keys must not be null."""
    entry_json = to_json(create_map(key_col, value_col))
    without_braces = substring(entry_json, 2, length(entry_json) - 2)
    write_documents(
        zones_df.orderBy(key_col).select(without_braces.alias("item")),
        folder,
        JSON_OBJECT,
        name,
    )


def read_index(
    spark: SparkSession, folder: str, value_type: str = "string", name: str = INDEX_FILE
) -> DataFrame:
    """Read an index as (`key`, `value`) rows. Returns an empty DataFrame if the index does not exist."""
    entry_json = concat(lit("{"), "item", lit("}"))
    path = f"{folder}/{name}"
    entries_df = read_items(
        spark, [path] if folders.exists(spark, path) else [], JSON_OBJECT
    )
    return entries_df.select(
        explode(
            from_json(entry_json, f"map<string, {value_type}>", {"mode": "FAILFAST"})
        )
    )


def look_up(spark: SparkSession, folder: str, key: str) -> str | None:
    """Return the index value for `key`, or None if the key is missing."""
    row = read_index(spark, folder).filter(col("key") == key).first()
    return row and row.value
