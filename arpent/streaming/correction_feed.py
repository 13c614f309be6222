"""Monitor the corrections stream and convert it to map features, deduplicating by `update_id`."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from arpent.functions.measures import to_hectares, sum_or_zero
from arpent.functions.outlines import web_ready
from arpent.operators.geometry import geometry_json, filter_invalid_geometries
from arpent.plans.ingest.corrections import drop_deleted
from arpent.plans.vocabulary import PARCEL_COLUMNS, commune
from arpent.scratch import checkpoint
from arpent.session import run_concurrently
from arpent.sources.batch_tables import BatchTable, KeyedTable
from arpent.streaming.deliveries import process_available_deduplicated

MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_HOURS = 168

_GROUP_KEYS = ["day", "commune"]
_COUNT_COLUMNS = ("n_updates", "n_deletes", "n_parcels")


def monitor_activity(
    corrections: DataFrame, folder: str, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Aggregate corrections by UTC day and commune. Late ones are excluded and stored unchanged in the `late` table.

    Each batch increments the stored `totals` of the affected days and communes. The `parcels` table tracks which
    parcels have already been counted in each group.
    """
    spark = corrections.sparkSession
    is_late = (
        unix_micros("received_at") - unix_micros("changed_at")
        > late_after_hours * MICROS_PER_HOUR
    )
    day = floor(unix_seconds("changed_at") / 86_400).cast("int").alias("day")
    parcels_schema = StructType.fromDDL("parcel_id long, day int, commune string")
    totals_schema = StructType.fromDDL(
        f"day int, commune string, {' long, '.join(_COUNT_COLUMNS)} long, area double"
    )
    late_table = BatchTable(spark, f"{folder}/late", corrections.schema)
    parcels = KeyedTable(
        spark, f"{folder}/parcels", parcels_schema, parcels_schema.names
    )
    totals = KeyedTable(spark, f"{folder}/totals", totals_schema, _GROUP_KEYS)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        by_parcel = batch_df.filter(~is_late).groupBy("parcel_id", day, commune())
        area = F.sum(when(~col("is_delete"), col("area"))).alias("area")
        counts = count("*").alias("n_updates"), count_if("is_delete").alias("n_deletes")
        deltas_df = checkpoint(by_parcel.agg(*counts, area))
        seen_df, previous_df = run_concurrently(
            spark,
            *(
                partial(table.look_up, deltas_df, batch_id)
                for table in (parcels, totals)
            ),
        )
        parcels.upsert(batch_id, deltas_df.select(*parcels.keys).subtract(seen_df))

        for df in (
            previous_df,
            parcels.changes.read([batch_id]).withColumn("n_parcels", lit(1)),
        ):
            deltas_df = deltas_df.unionByName(df, allowMissingColumns=True)
        sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
        totals.upsert(
            batch_id,
            deltas_df.groupBy(*_GROUP_KEYS).agg(
                *sums, sum_or_zero(col("area")).alias("area")
            ),
        )

    def append_late_records(batch_df: DataFrame, batch_id: int) -> None:
        late_table.append(batch_id, batch_df.filter(is_late))

    process_available_deduplicated(
        corrections, "update_id", folder, update_totals, append_late_records
    )
    change_day = date_from_unix_date("day").alias("change_day")
    return totals.read().select(
        change_day, "commune", *_COUNT_COLUMNS, to_hectares("area").alias("declared_ha")
    )


def write_feature_feed(corrections: DataFrame, folder: str) -> DataFrame:
    """Append one map action per correction (draw a feature or remove a parcel) to the `feed` table and return it."""
    feed_table = BatchTable(
        corrections.sparkSession, f"{folder}/feed", _to_map_actions(corrections).schema
    )
    quarantine_table = BatchTable(
        corrections.sparkSession,
        f"{folder}/quarantine",
        filter_invalid_geometries(corrections).schema,
    )
    process_available_deduplicated(
        corrections,
        "update_id",
        folder,
        lambda batch_df, batch_id: feed_table.append(
            batch_id, _to_map_actions(batch_df)
        ),
        lambda batch_df, batch_id: quarantine_table.append(
            batch_id, filter_invalid_geometries(drop_deleted(batch_df))
        ),
    )
    return feed_table.read().drop("batch")


def _to_map_actions(corrections: DataFrame) -> DataFrame:
    geometries_df = geometry_json(
        corrections, web_ready(when(~col("is_delete"), col("geom")))
    )
    has_geometry = isnotnull("geometry_type")
    properties = {"commune": col("nom_officiel"), **PARCEL_COLUMNS.properties()}
    return geometries_df.select(
        "update_id",
        "parcel_id",
        when(has_geometry, "draw").otherwise("remove").alias("action"),
        *(when(has_geometry, value).alias(name) for name, value in properties.items()),
        "geometry_json",
    )
