"""Build all data for the map site in a single resumable run.

Each output is published independently. A marker in `_built` then records its input files, and later runs skip outputs
whose marker still matches the inputs.
"""

import posixpath
from collections.abc import Callable, Sequence
from functools import cache, partial, reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from arpent.operators.ranking import sort_rows
from arpent.plans.cover.statistics import cover_stats
from arpent.plans.crops.statistics import crop_stats
from arpent.plans.dictionary.entries import ordered_dictionary
from arpent.plans.exports.by_zone import export_by_zone
from arpent.plans.exports.prepared import prepare_layer
from arpent.plans.exports.whole_layer import export_layer
from arpent.plans.vocabulary import COVER_COLUMNS, PARCEL_COLUMNS
from arpent.plans.zones.profiles import (
    zone_cover_profile,
    zone_cover_totals,
    zone_crop_profile,
    zone_crop_totals,
)
from arpent.scratch import checkpoint, materialize_to_parquet
from arpent.session import run_concurrently
from arpent.sources import folders, schemas
from arpent.sources.documents import FEATURE_COLLECTION, JSON_ARRAY, read_items
from arpent.sources.json_arrays import write_json_array
from arpent.sources.map_files import SUFFIX
from arpent.sources.tables import scan_layer
from arpent.sources.workbooks import read_workbooks


class Output(NamedTuple):
    """A site output: its file or folder name, its input paths, and a callback that publishes it to a given path."""

    name: str
    inputs: Sequence[str]
    publish: Callable[[str], object]


def build_site(
    spark: SparkSession,
    parcels_path: str,
    cover_path: str,
    dictionary_path: str,
    out_dir: str,
) -> DataFrame:
    """Build missing or stale outputs and return the file and record counts read back from every output.

    The dictionary may be a Parquet table or an `.xlsx` file. All schemas are validated before anything is written.
    """
    outputs = _define_outputs(spark, parcels_path, cover_path, dictionary_path)
    builds = (
        partial(
            folders.build_if_stale,
            spark,
            posixpath.join(out_dir, name),
            inputs,
            publish,
        )
        for name, inputs, publish in outputs
    )
    run_concurrently(spark, *builds)
    return reduce(
        DataFrame.unionByName,
        (_count_output(spark, output.name, out_dir) for output in outputs),
    )


def _define_outputs(
    spark: SparkSession, parcels_path: str, cover_path: str, dictionary_path: str
) -> list[Output]:
    parcels = scan_layer(spark, parcels_path, schemas.PARCELS)
    cover = scan_layer(spark, cover_path, schemas.LAND_COVER)
    if dictionary_path.endswith(".xlsx"):
        dictionary = materialize_to_parquet(
            read_workbooks(spark, dictionary_path, schemas.DICTIONARY_COLUMNS).drop(
                "path"
            )
        )
    else:
        dictionary = scan_layer(spark, dictionary_path, schemas.CROP_DICTIONARY)

    def json_output(
        name: str, inputs: Sequence[str], build_df: Callable[[], DataFrame]
    ) -> Output:
        return Output(
            f"{name}.json", inputs, lambda path: write_json_array(build_df(), path)
        )

    # Both statistics outputs of a layer reuse the same totals, aggregated by commune and code.
    crop_totals = _memoize(checkpoint, zone_crop_totals(parcels))
    cover_totals = _memoize(checkpoint, zone_cover_totals(cover))

    # A global sort evaluates its input twice, so checkpoint the profiles first.
    def build_crop_profiles() -> DataFrame:
        profiles = zone_crop_profile(crop_totals(), dictionary, totalled=True)
        return sort_rows(checkpoint(profiles), "commune", "departement")

    def build_cover_profiles() -> DataFrame:
        return sort_rows(
            checkpoint(zone_cover_profile(cover_totals(), totalled=True)), "commune"
        )

    prepare_parcels = _memoize(prepare_layer, parcels, PARCEL_COLUMNS)
    prepare_cover = _memoize(prepare_layer, cover, COVER_COLUMNS)
    crop_paths = [parcels_path, dictionary_path]
    return [
        json_output(
            "dico-culture", [dictionary_path], lambda: ordered_dictionary(dictionary)
        ),
        json_output(
            "stats-culture",
            crop_paths,
            lambda: crop_stats(crop_totals(), dictionary, totalled=True),
        ),
        json_output(
            "stats-cs", [cover_path], lambda: cover_stats(cover_totals(), totalled=True)
        ),
        json_output("stats-commune", crop_paths, build_crop_profiles),
        json_output("stats-commune-ocs", [cover_path], build_cover_profiles),
        Output(
            "parcelles-full.geojson",
            [parcels_path],
            lambda path: export_layer(prepare_parcels(), PARCEL_COLUMNS, path),
        ),
        Output(
            "communes",
            [parcels_path],
            lambda path: export_by_zone(prepare_parcels(), PARCEL_COLUMNS, path),
        ),
        Output(
            "communes-ocs",
            [cover_path],
            lambda path: export_by_zone(prepare_cover(), COVER_COLUMNS, path),
        ),
    ]


def _memoize(func: Callable[..., DataFrame], *args: object) -> Callable[[], DataFrame]:
    """Return a callable that lazily computes and caches `func(*args)`. Concurrent callers block until it is ready."""
    lock = Lock()
    compute = cache(partial(func, *args))

    def get_result() -> DataFrame:
        with lock:
            return compute()

    return get_result


def _count_output(spark: SparkSession, name: str, out_dir: str) -> DataFrame:
    stem, suffix = posixpath.splitext(name)
    document_format = JSON_ARRAY if suffix == ".json" else FEATURE_COLLECTION
    records = read_items(
        spark, posixpath.join(out_dir, name), document_format, f"*{suffix or SUFFIX}"
    )
    n_files = lit(1).cast("long") if suffix else count_distinct("file")
    return records.agg(
        lit(stem).alias("output_name"),
        n_files.alias("n_files"),
        count("*").alias("n_records"),
    )
