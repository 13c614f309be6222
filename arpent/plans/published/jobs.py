"""Job entry points for the published maps."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arpent.operators.selection import filter_equal
from arpent.plans.published import archive, listings, rotation
from arpent.plans.vocabulary import CHAPTER_ALIASES, DEFAULT_COMMUNE
from arpent.scratch import output_path
from arpent.sources.features import explode_features, ingest_features, parse_collections
from arpent.sources.folders import build_if_stale
from arpent.sources.tables import load, table_path


def feature_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the published map files into the `features` table, including geometry.

    Files that are not a single complete FeatureCollection are quarantined with the failure reason.
    """
    files = load(spark, data_dir, "feature_files", spread=True)
    features = ingest_features(files, output_path(spark, out_dir, "features")).drop(
        "coordinates"
    )
    return features.select(
        "file_id", "feature_no", *features.drop("file_id", "feature_no").columns
    )


def feature_file_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box (west, south, east, north) of each readable map file.

    This lets a page set its map viewport before the file has loaded.
    """
    return listings.file_bounds(
        parse_collections(load(spark, data_dir, "feature_files", spread=True))
    )


def zone_parcel_list(
    spark: SparkSession, data_dir: str, aliases: Mapping[str, str] = CHAPTER_ALIASES
) -> DataFrame:
    """Build the table shown under each published parcel map: crop, crop family and hectares, ranked by area."""
    features = _load_features(spark, data_dir, "parcels")
    return listings.zone_parcel_list(
        features, load(spark, data_dir, "crop_dictionary"), aliases
    )


def zone_cover_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table shown under each published cover map: land cover, land use and hectares, ranked by area."""
    return listings.zone_cover_list(_load_features(spark, data_dir, "cover"))


def zone_map_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    commune: str = DEFAULT_COMMUNE,
) -> DataFrame:
    """Return one commune's published parcel features, enriched with crop labels and palette indexes.

    The indexed archive under `maps` is rebuilt first if the source files have changed. The lookup then reads only the
    requested commune's files.
    """
    folder = output_path(spark, out_dir, "maps")
    build_archive = partial(
        archive.store_maps, load(spark, data_dir, "feature_files", spread=True)
    )
    build_if_stale(
        spark, folder, [table_path(data_dir, "feature_files")], build_archive
    )
    features = archive.read_commune(spark, folder, commune, "parcels")
    return listings.coloured_features(
        features, load(spark, data_dir, "crop_dictionary")
    )


def crop_rotation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overlay the parcel maps of consecutive years and sum the hectares of each crop-to-crop transition.

    The files are first ingested into the `parcel_features` table, and unreadable ones are quarantined.
    """
    files = filter_equal(
        load(spark, data_dir, "feature_files", spread=True), "layer", "parcels"
    )
    return rotation.crop_rotation(
        ingest_features(files, output_path(spark, out_dir, "parcel_features"))
    )


def _load_features(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    files = filter_equal(
        load(spark, data_dir, "feature_files", spread=True), "layer", layer
    )
    return explode_features(parse_collections(files).drop("geojson"))
