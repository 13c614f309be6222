"""Sort, merge and validate crop dictionary entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from arpent.operators.aggregates import area_by, count_by
from arpent.operators.ranking import sort_rows
from arpent.operators.selection import drop_missing
from arpent.plans.vocabulary import surface_ha
from arpent.sources.schemas import DICTIONARY_COLUMNS

CURRENT_EDITION = 2026

# Sort order of a published dictionary. Chapter numbers are strings, so "10" sorts before "2".
ENTRY_ORDER = ("num_chapitre", "code_culture", "sheet_row")


def ordered_dictionary(dictionary: DataFrame) -> DataFrame:
    """Sort a dictionary by `ENTRY_ORDER` and select its six string columns."""
    return sort_rows(dictionary, *ENTRY_ORDER).select(*DICTIONARY_COLUMNS)


def ordered_entries(workbooks: DataFrame) -> DataFrame:
    """Explode parsed workbooks into one row per entry, with its `pos`; an empty workbook yields one row of nulls.

    Each workbook's entry array is sorted before exploding, which avoids a shuffle and keeps its rows contiguous.
    """

    def with_sort_key(entry: Column) -> Column:
        nulls_last_keys = (
            key for name in ENTRY_ORDER for key in (entry[name].isNull(), entry[name])
        )
        return struct(*nulls_last_keys, entry.alias("entry"))

    sorted_entries = sort_array(transform("entries", with_sort_key)).entry
    entries = workbooks.select(
        "workbook_id", posexplode_outer(sorted_entries).alias("place", "entry")
    )
    pos = (col("place") + 1).cast("long").alias("pos")
    return entries.select(
        "workbook_id",
        "entry.sheet_row",
        pos,
        *(f"entry.{name}" for name in DICTIONARY_COLUMNS),
    )


def merge_editions(
    workbooks: DataFrame, dictionary: DataFrame, edition: int = CURRENT_EDITION
) -> DataFrame:
    """Return the latest entry and the entry count for each code in the parsed workbooks or the current dictionary.

    Within an edition, the current dictionary takes precedence, then the highest `workbook_id`, then the last sheet row.
    """
    entries = workbooks.select("workbook_id", "edition", inline("entries")).unionByName(
        dictionary.withColumn("edition", lit(edition)), allowMissingColumns=True
    )
    precedence = [
        "edition",
        isnull("workbook_id").alias("is_current"),
        "workbook_id",
        "sheet_row",
    ]
    grouped = drop_missing(entries, "code_culture").groupBy("code_culture")
    merged = grouped.agg(
        F.max(struct(*precedence, *DICTIONARY_COLUMNS[1:])).alias("winner"),
        count("*").alias("n_entries"),
        count_distinct("nom_culture").alias("n_names"),
    )
    latest_entry_cols = (
        f"winner.{name}" for name in (*DICTIONARY_COLUMNS[1:], "edition", "workbook_id")
    )
    return merged.select("code_culture", *latest_entry_cols, "n_entries", "n_names")


def dictionary_gaps(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Classify each code in either table as unknown, repeated, unused or ok, with its parcel count and hectares."""
    parcel_totals = area_by(drop_missing(parcels, "code_cultu"), ["code_cultu"]).toDF(
        "code", "n_parcelles", "area"
    )
    entry_counts = count_by(
        drop_missing(dictionary, "code_culture"), ["code_culture"]
    ).toDF("code", "n_entries")
    codes = parcel_totals.join(entry_counts, "code", "full").fillna(0)
    status = (
        when(col("n_entries") == 0, "unknown")
        .when(col("n_entries") > 1, "repeated")
        .when(col("n_parcelles") == 0, "unused")
        .otherwise("ok")
    )
    return codes.select(
        "code", status.alias("status"), "n_entries", "n_parcelles", surface_ha()
    )
