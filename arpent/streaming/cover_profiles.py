"""Maintain commune profiles incrementally as land-cover files arrive.

Spark's state store holds the totals per commune and code. Totals updated by a micro-batch replace those stored with
the commune's profile, and only the affected profiles are recomputed and upserted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, flatten, inline, struct

from arpent.operators.aggregates import area_by
from arpent.operators.ranking import last_per_key
from arpent.operators.selection import drop_missing
from arpent.plans.cover.statistics import cover_profile, group_totals
from arpent.plans.vocabulary import commune
from arpent.scratch import checkpoint
from arpent.sources.batch_tables import KeyedTable
from arpent.sources.tables import from_records
from arpent.streaming.deliveries import process_available_batches


def maintain_cover_profiles(land_cover: DataFrame, folder: str) -> DataFrame:
    """Update the commune profiles table from a stream of polygons and return it."""
    spark = land_cover.sparkSession
    totals_df = area_by(drop_missing(land_cover, "nom_officiel"), [commune(), "cs24"])
    schema = _build_profiles(from_records(spark, [], totals_df.schema)).schema
    table = KeyedTable(spark, f"{folder}/profiles", schema, ["commune"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only commits state when the whole batch is computed, so materialize it even if its output exists.
        updated_df = checkpoint(batch_df)
        stored_df = table.look_up(updated_df).select("commune", inline("codes"))
        # Counts increase monotonically, so the row with the highest count is the latest for each code.
        table.upsert(
            batch_id,
            _build_profiles(
                last_per_key(
                    updated_df.unionByName(stored_df), ["commune", "cs24"], ["n"]
                )
            ),
        )

    process_available_batches(totals_df, folder, process_batch, mode="update")
    return table.read().drop("codes")


def _build_profiles(totals_df: DataFrame) -> DataFrame:
    """Build commune profiles with a `codes` array of per-code totals, whose size is bounded by the code list."""
    groups_df = group_totals(
        totals_df, ["commune"], collect_list(struct("cs24", "n", "area")).alias("codes")
    )
    return cover_profile(
        groups_df, ["commune"], flatten(collect_list("codes")).alias("codes")
    )
