"""Streaming job entry points. Rerun a job with the same `out_dir` to process data that arrived since the last run."""

from pyspark.sql import DataFrame, SparkSession

from arpent.scratch import output_path
from arpent.session import session_with_settings
from arpent.sources.tables import load
from arpent.streaming.correction_feed import write_feature_feed, monitor_activity
from arpent.streaming.cover_profiles import maintain_cover_profiles
from arpent.streaming.crop_totals import labelled_crop_totals, maintain_crop_totals
from arpent.streaming.deliveries import stream_table


def stream_crop_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the totals per crop after each micro-batch of corrections.

    The layer is aggregated once; afterwards only the deltas of changed parcels are applied.
    """
    folder = output_path(spark, out_dir, "live_crop_stats")
    parcels = load(spark, data_dir, "parcels")
    crop_dictionary = load(spark, data_dir, "crop_dictionary")
    totals_df = maintain_crop_totals(
        parcels, stream_table(spark, data_dir, "parcel_updates", folder), folder
    )
    return labelled_crop_totals(totals_df, crop_dictionary)


def stream_zone_cover_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int = 8,
) -> DataFrame:
    """Incrementally update the commune cover profiles as land-cover files arrive.

    Profiles are available before all files have arrived, and converge to the output of `zone_cover_profile`.
    `state_partitions` cannot change after the first run; allow about one per million (commune, code) pairs.
    """
    folder = output_path(spark, out_dir, "live_cover_profiles")
    isolated_session = session_with_settings(
        spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
    )
    return maintain_cover_profiles(
        stream_table(isolated_session, data_dir, "land_cover", folder), folder
    )


def stream_update_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count corrections per day and commune.

    Duplicates are counted once. Corrections received over a week after their event time go to the `late` table.
    """
    folder = output_path(spark, out_dir, "update_activity")
    return monitor_activity(
        stream_table(spark, data_dir, "parcel_updates", folder), folder
    )


def stream_feature_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each correction into a live map action: draw a feature or remove a parcel.

    Each correction appears in the feed exactly once, even after a restart.
    """
    folder = output_path(spark, out_dir, "feature_feed")
    return write_feature_feed(
        stream_table(spark, data_dir, "parcel_updates", folder), folder
    )
