"""Entry points for the ingestion jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arpent.operators.aggregates import area_by, count_non_null
from arpent.plans.ingest.corrections import (
    merge_by_arrival,
    open_parcel_store,
    drop_deleted,
)
from arpent.plans.ingest.intake import BUCKET_DIGITS, ingest_layer
from arpent.plans.vocabulary import (
    LAYER_COLUMNS,
    fill_missing_area,
    union_layers,
    surface_ha,
)
from arpent.scratch import new_scratch_path, output_path
from arpent.session import run_concurrently
from arpent.sources.tables import load, load_layers, scan_layer, table_path


def layer_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in every column of both layers.

    No schema is enforced, so this job can profile input that fails schema validation in other jobs.
    """
    layers = {
        name: scan_layer(spark, table_path(data_dir, name)) for name in LAYER_COLUMNS
    }
    return union_layers(
        {name: count_non_null(layer, layer.columns) for name, layer in layers.items()}
    )


def layer_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bucket_digits: int = BUCKET_DIGITS,
) -> DataFrame:
    """Split each raw layer into a table clustered by commune and a quarantine, and return totals per outcome.

    A row is accepted if it has a parseable geometry, a commune and a code.
    """
    out_dir, layers = out_dir or new_scratch_path(spark), load_layers(spark, data_dir)

    def ingest_and_count(name: str) -> DataFrame:
        ingested = ingest_layer(
            layers[name],
            LAYER_COLUMNS[name],
            output_path(spark, out_dir, name),
            bucket_digits,
        )
        return fill_missing_area(area_by(ingested, ["outcome"])).select(
            "outcome", "n", surface_ha()
        )

    counts = run_concurrently(
        spark, *(partial(ingest_and_count, name) for name in layers)
    )
    return union_layers(dict(zip(layers, counts))).withColumnRenamed("n", "n_rows")


def parcel_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert corrections into `parcel_store` in batches and return the non-deleted parcels.

    The latest correction by event time wins, even with late or duplicate delivery.
    """
    store = open_parcel_store(
        spark,
        output_path(spark, out_dir, "parcel_store"),
        load(spark, data_dir, "parcels"),
    )
    merge_by_arrival(store, load(spark, data_dir, "parcel_updates"), n_batches)
    parcels = drop_deleted(store.read()).drop(
        "is_delete", "changed_at", "received_at", "bbox"
    )
    return parcels.select("parcel_id", *parcels.drop("parcel_id").columns)
