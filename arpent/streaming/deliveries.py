"""Read incoming Parquet files as a stream and process all available micro-batches."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from arpent.scratch import checkpoint
from arpent.session import run_concurrently
from arpent.sources import folders
from arpent.sources.batch_tables import KeyedTable
from arpent.sources.tables import load, table_path, write_table

N_BATCHES = 3
FILE_BYTES = 128 << 20


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Stream an input table with its declared schema, reading the existing files in about `n_batches` micro-batches.

    A directory is monitored for new files. A single-file table is first split, once, into the `inbox` directory under
    the stream's `folder`.
    """
    df = load(spark, data_dir, name)
    path = table_path(data_dir, name)
    if not folders.is_folder(spark, path):
        path = _split_file_once(df, path, f"{folder}/inbox", n_batches)
    files_per_batch = max(
        1, len(spark.read.schema(df.schema).parquet(path).inputFiles()) // n_batches
    )
    # With the default maxFileAge, Spark would skip new files whose timestamp is more than a week old.
    reader = spark.readStream.schema(df.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path)


def process_available_batches(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `handler` with each unprocessed micro-batch and its batch ID, blocking until all are processed."""
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start().awaitTermination()


def process_available_deduplicated(
    stream: DataFrame,
    key: str,
    folder: str,
    *handlers: Callable[[DataFrame, int], None],
) -> None:
    """Pass all available micro-batches to each handler, deduplicated by `key` within and across batches.

    Duplicates can arrive at any time, so Spark's built-in deduplication would need unbounded state, and would send all
    copies to one task. Keys are stored in the sorted `seen` table instead, and each batch reads only its key ranges.
    """
    spark = stream.sparkSession
    seen_keys = KeyedTable(spark, f"{folder}/seen", stream.select(key).schema, [key])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(
            batch_df.dropDuplicates([key]).join(
                seen_keys.look_up(batch_df, before=batch_id), key, "left_anti"
            )
        )
        run_concurrently(
            spark,
            partial(seen_keys.upsert, batch_id, new_df),
            *(partial(handler, new_df, batch_id) for handler in handlers),
        )

    process_available_batches(stream, folder, process_batch)


def _split_file_once(
    df: DataFrame, file_path: str, inbox_dir: str, n_batches: int
) -> str:
    """Split a file into several by row order. It must not change afterwards, as the stream would miss the changes."""
    spark = df.sparkSession
    version = folders.fingerprint(spark, file_path)
    if not (
        existing_versions := [
            name
            for name in folders.list_folder(spark, inbox_dir)
            if not name.startswith("_")
        ]
    ):
        n_files = max(
            n_batches, math.ceil(folders.size_in_bytes(spark, file_path) / FILE_BYTES)
        )
        indexed_df = df.withColumn("_place", col("_metadata.row_index"))
        write_table(
            indexed_df.repartitionByRange(n_files, "_place").drop("_place"),
            f"{inbox_dir}/{version}",
        )
    elif existing_versions != [version]:
        raise ValueError(
            f"{file_path} has changed since this stream began; deliver new rows as new files in a folder"
        )
    return f"{inbox_dir}/{version}"
