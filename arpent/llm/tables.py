"""Schemas and loader for the corpus input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arpent.sources.tables import read_table, table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def load(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table and validate its schema. With `spread`, a small table is repartitioned across the cores."""
    return read_table(
        spark,
        table_path(data_dir, name),
        StructType.fromDDL(TABLE_SCHEMAS[name]),
        spread,
    )
