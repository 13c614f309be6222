"""Maintain crop statistics incrementally from a stream of corrections.

Each micro-batch is upserted into the parcel store. Old row versions are then subtracted from the totals and new ones
added, which avoids re-aggregating the layer. Areas are summed as decimals to avoid floating-point drift.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DecimalType, LongType, StringType, StructType

from arpent.functions.measures import share_of_total
from arpent.operators.aggregates import roll_up
from arpent.plans.ingest.corrections import open_parcel_store, drop_deleted
from arpent.plans.vocabulary import surface_ha, join_last_entry
from arpent.sources.batch_tables import INITIAL_LOAD_BATCH, BatchTable
from arpent.streaming.deliveries import process_available_batches

EXACT_AREA_TYPE = DecimalType(38, 12)
TOTALS_SCHEMA = (
    StructType()
    .add("code_cultu", StringType())
    .add("n", LongType())
    .add("area", EXACT_AREA_TYPE)
)


def maintain_crop_totals(
    parcels: DataFrame, corrections: DataFrame, folder: str
) -> DataFrame:
    """Store a snapshot of the totals per crop code after each micro-batch and return the latest one."""
    spark = parcels.sparkSession
    store = open_parcel_store(spark, f"{folder}/parcels", parcels)
    totals = BatchTable(spark, f"{folder}/totals", TOTALS_SCHEMA)
    totals.append(
        INITIAL_LOAD_BATCH,
        roll_up(_signed_deltas(store.read(before=0), +1), ["code_cultu"]),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.upsert(batch_id, batch_df)
        new_df = store.changes.read([batch_id])
        old_df = store.look_up(new_df, before=batch_id)
        previous_totals_df = totals.read(
            [batch_id - 1 if batch_id else INITIAL_LOAD_BATCH]
        ).drop("batch")
        combined_df = previous_totals_df.unionByName(
            _signed_deltas(old_df, -1)
        ).unionByName(_signed_deltas(new_df, +1))
        totals.append(
            batch_id, roll_up(combined_df, ["code_cultu"]).filter(col("n") > 0)
        )

    process_available_batches(corrections, folder, process_batch)
    return totals.read(totals.batches()[-1:]).select(
        "code_cultu", "n", col("area").cast("double")
    )


def labelled_crop_totals(totals_df: DataFrame, crop_dictionary: DataFrame) -> DataFrame:
    """Enrich the totals per crop code with crop names, area in hectares and share of the total area."""
    return join_last_entry(totals_df, crop_dictionary).select(
        "code_cultu",
        "nom_culture",
        "nom_chapitre",
        col("n").alias("n_parcelles"),
        surface_ha(),
        share_of_total("area").alias("part_surface"),
    )


def _signed_deltas(df: DataFrame, sign: int) -> DataFrame:
    area = (sign * coalesce("area", lit(0.0))).cast(EXACT_AREA_TYPE)
    return drop_deleted(df).select(
        "code_cultu", lit(sign).cast("long").alias("n"), area.alias("area")
    )
