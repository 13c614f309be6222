"""Entry points for the crop dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, isnotnull, isnull, lit, when

from arpent.functions.geojson import to_json_object
from arpent.plans.dictionary import entries
from arpent.scratch import checkpoint, output_path, materialize_to_parquet
from arpent.sources import folders
from arpent.sources.batch_tables import BatchTable, KeyedTable
from arpent.sources.documents import JSON_ARRAY, write_documents
from arpent.sources.schemas import DICTIONARY_COLUMNS
from arpent.sources.tables import load, load_crops, quarantine
from arpent.sources.workbooks import parse_workbooks


def dictionary_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each crop workbook to `dictionaries/<workbook_id>.json`, sorted by chapter and code.

    A file that is missing, damaged or without a `code_culture` header goes to quarantine.
    """
    export_dir = output_path(spark, out_dir, "dictionaries")
    workbooks = materialize_to_parquet(
        _parsed(load(spark, data_dir, "crop_workbooks", spread=True))
    )
    sorted_entries = entries.ordered_entries(workbooks.filter(isnull("reason")))
    json_items = sorted_entries.select(
        format_string("%d.json", "workbook_id").alias("file"),
        when(isnotnull("pos"), to_json_object(*DICTIONARY_COLUMNS)).alias("item"),
    )

    def publish() -> None:
        with folders.publishing(spark, export_dir) as staging_dir:
            write_documents(json_items, staging_dir, JSON_ARRAY)

    quarantine(_rejected_workbooks(workbooks), export_dir, publish)
    return sorted_entries.filter(isnotnull("pos"))


def dictionary_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update `merged_dictionary`, which holds the latest entry for each code across all editions.

    The table is used to label historical maps. Each run parses only new workbooks and upserts only changed rows.
    Codes with no remaining entries are soft-deleted by setting `n_entries` to 0.
    """
    table_dir = output_path(spark, out_dir, "merged_dictionary")
    workbooks = load(spark, data_dir, "crop_workbooks", spread=True)
    parsed_table = BatchTable(
        spark, f"{table_dir}/workbooks", _parsed(workbooks).schema
    )
    parsed_table.append(
        parsed_table.next_batch(),
        _parsed(workbooks.join(parsed_table.read(), "workbook_id", "left_anti")),
    )

    merged = checkpoint(
        entries.merge_editions(
            parsed_table.read(), load(spark, data_dir, "crop_dictionary")
        )
    )
    codes_table = KeyedTable(
        spark, f"{table_dir}/codes", merged.schema, ["code_culture"]
    )
    active_codes = codes_table.read().filter("n_entries > 0")
    tombstones = active_codes.join(merged, "code_culture", "left_anti").withColumn(
        "n_entries", lit(0)
    )
    changes = merged.subtract(active_codes).unionByName(tombstones)
    quarantine(
        _rejected_workbooks(parsed_table.read().drop("batch")),
        table_dir,
        lambda: codes_table.upsert(codes_table.changes.next_batch(), changes),
    )
    return codes_table.read().filter("n_entries > 0")


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile parcel crop codes with dictionary codes in both directions.

    Unknown codes get default labels and duplicate codes are double-counted; the hectares quantify the impact.
    """
    return entries.dictionary_gaps(*load_crops(spark, data_dir, "area"))


def _parsed(workbooks: DataFrame) -> DataFrame:
    """Parse workbook entries, keeping the raw bytes only for rejected workbooks."""
    parsed = parse_workbooks(workbooks, "xlsx", DICTIONARY_COLUMNS)
    return parsed.withColumn("xlsx", when(isnotnull("reason"), col("xlsx")))


def _rejected_workbooks(workbooks: DataFrame) -> DataFrame:
    return workbooks.filter(isnotnull("reason")).drop("entries")
