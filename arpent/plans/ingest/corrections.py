"""Apply corrections to parcels.

The latest correction by event time wins for each parcel, regardless of arrival order. Deletes are kept as tombstones,
so an older, late-arriving correction cannot restore a deleted parcel.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from arpent.operators.ranking import last_per_key
from arpent.scratch import materialize_to_parquet
from arpent.sources.batch_tables import KeyedTable
from arpent.sources.schemas import PARCEL_UPDATES, PARCELS

PRECEDENCE_COLUMNS = ("changed_at", "update_id")


def apply_corrections(parcels: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the current state of the parcels after applying all corrections."""
    upserts = drop_deleted(last_per_key(corrections, ["parcel_id"], PRECEDENCE_COLUMNS))
    unchanged = parcels.join(
        corrections.select("parcel_id").distinct(), "parcel_id", "left_anti"
    )
    return unchanged.unionByName(upserts.select(*parcels.columns))


def drop_deleted(df: DataFrame) -> DataFrame:
    """Filter out tombstone rows."""
    return df.filter(~col("is_delete"))


def open_parcel_store(spark: SparkSession, path: str, parcels: DataFrame) -> KeyedTable:
    """Open the table of parcels and their latest corrections, initializing it from `parcels` if it does not exist."""
    store = KeyedTable(spark, path, PARCEL_UPDATES, ["parcel_id"], PRECEDENCE_COLUMNS)
    null_defaults = {
        field.name: lit(None).cast(field.dataType)
        for field in PARCEL_UPDATES
        if field not in PARCELS
    }
    store.create(parcels.withColumns(null_defaults | {"is_delete": lit(False)}))
    return store


def merge_by_arrival(store: KeyedTable, corrections: DataFrame, n_batches: int) -> None:
    """Upsert pending corrections in batches covering equal `received_at` intervals.

    A correction is pending if it is newer than its parcel's stored row, regardless of arrival time. Each run therefore
    picks up late-arriving data and anything an interrupted run left unprocessed.
    """
    pending = materialize_to_parquet(store.newer(corrections))
    received_micros = unix_micros("received_at")
    min_micros, max_micros = pending.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if min_micros is None:
        return
    boundaries = {
        min_micros + (max_micros + 1 - min_micros) * i // n_batches
        for i in range(n_batches + 1)
    }
    for start, end in pairwise(sorted(boundaries)):
        batch_bounds = (timestamp_micros(lit(bound)) for bound in (start, end - 1))
        store.upsert(
            store.changes.next_batch(),
            pending.filter(col("received_at").between(*batch_bounds)),
        )
