"""Export a layer as one GeoJSON file per commune, either in full or incrementally.

The output folder contains a `<slug>.geojson` per commune, `index.json` mapping names to slugs, and `versions.json`
with a digest of each file's source rows. A commune is skipped if its name is missing, its slug collides with another,
or its slug is too long for a file name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from arpent.functions.measures import sum_or_zero
from arpent.operators.joins import join_groups
from arpent.operators.zone_names import assign_slugs
from arpent.plans.exports.prepared import prepare_layer, readable, rejected_rows
from arpent.plans.exports.whole_layer import with_feature_json
from arpent.plans.vocabulary import LayerColumns, commune
from arpent.scratch import checkpoint
from arpent.session import run_concurrently
from arpent.sources import folders
from arpent.sources.documents import retire_documents
from arpent.sources.indexes import read_index, write_index
from arpent.sources.map_files import SUFFIX, write_geojson_by_zone
from arpent.sources.tables import quarantine

STATUS_WRITTEN = "written"
VERSIONS_FILE = "versions.json"
MAX_FILE_NAME_BYTES = 255
_VERSION_FIELDS = ("slug", "n_features", "digest")


class UnwritableZoneError(ValueError):
    """Raised in strict mode when a commune has no valid, unique file name."""


def plan_zones(prepared: DataFrame) -> DataFrame:
    """Return the slug, export status, totals and content digest of each `nom_officiel` with a parseable geometry."""
    zones = readable(prepared).groupBy("nom_officiel")
    zones = zones.agg(
        count("*").alias("n_features"),
        sum_or_zero(col("s")).alias("surface_ha"),
        F.hex(bit_xor("source_hash")).alias("digest"),
    )
    status = (
        when(isnull("slug"), "no_name")
        .when(col("n_names") > 1, "collision")
        .when(octet_length("slug") + len(SUFFIX) > MAX_FILE_NAME_BYTES, "name_too_long")
        .otherwise(STATUS_WRITTEN)
    )
    return checkpoint(
        assign_slugs(zones, "nom_officiel").withColumn("status", status).drop("n_names")
    )


def export_by_zone(
    prepared: DataFrame, columns: LayerColumns, folder: str, strict: bool = False
) -> DataFrame:
    """Export a prepared layer in full, overwriting any previous export, and return each commune's status.

    With `strict`, raise `UnwritableZoneError` before writing anything if a commune would be skipped.
    """
    spark = prepared.sparkSession
    zones = plan_zones(prepared)
    if strict and (unwritable := zones.filter(col("status") != STATUS_WRITTEN).first()):
        raise UnwritableZoneError(
            f"Commune {unwritable.nom_officiel!r} cannot have a file: {unwritable.status}"
        )
    writable_zones = zones.filter(col("status") == STATUS_WRITTEN)

    def publish() -> None:
        with folders.publishing(spark, folder) as staging_dir:
            run_concurrently(
                spark,
                lambda: _write_maps(prepared, columns, writable_zones, staging_dir),
                lambda: write_index(
                    writable_zones, staging_dir, "nom_officiel", "slug"
                ),
                lambda: _write_versions(writable_zones, staging_dir),
            )

    quarantine(_skipped_rows(prepared, zones), folder, publish)
    return zones.select(commune(), "slug", "status", "n_features", "surface_ha")


def refresh_by_zone(layer: DataFrame, columns: LayerColumns, folder: str) -> DataFrame:
    """Refresh an export incrementally, rebuilding only changed communes, and return the action taken for each file.

    Digests of affected files are cleared first, so an interrupted run cannot leave a stale file marked as up to date.
    """
    validated = prepare_layer(layer, columns, with_shapes=False)
    zones = plan_zones(validated)
    writable_zones = zones.filter(col("status") == STATUS_WRITTEN)
    changes = checkpoint(
        _diff_versions(_read_versions(layer.sparkSession, folder), writable_zones)
    )
    action = col("action")

    def publish() -> None:
        interim_version = {
            "n_features": col("n_before"),
            "digest": when(action == "kept", col("digest")),
        }
        _write_versions(changes.withColumns(interim_version), folder)
        stale_zones = changes.filter(action.isin("added", "rewritten"))
        _write_maps(
            prepare_layer(_join_zones(layer, stale_zones), columns),
            columns,
            stale_zones,
            folder,
        )
        write_index(writable_zones, folder, "nom_officiel", "slug")
        removed_zones = changes.filter(action == "removed").join(
            writable_zones, "slug", "left_anti"
        )
        retire_documents(
            removed_zones.select(concat("slug", lit(SUFFIX)).alias("file")), folder
        )
        _write_versions(writable_zones, folder)

    quarantine(_skipped_rows(validated, zones), folder, publish)
    return changes.select(
        commune(), "slug", "action", "n_before", col("n_features").alias("n_after")
    )


def _join_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    return join_groups(
        df,
        zones.select("nom_officiel", "slug", "n_features"),
        ["nom_officiel"],
        "n_features",
    )


def _write_maps(
    prepared: DataFrame, columns: LayerColumns, zones: DataFrame, folder: str
) -> None:
    """Write one GeoJSON file per zone. Including the id in the sort key avoids skew from large communes."""
    features = readable(prepared).select(
        "nom_officiel", columns.id, *columns.properties(), "geometry_json"
    )
    write_geojson_by_zone(
        with_feature_json(
            _join_zones(features, zones).orderBy("slug", columns.id), columns
        ),
        folder,
    )


def _skipped_rows(prepared: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the rows to quarantine. The join key is wrapped in a struct so that null commune names also match."""
    join_key = struct("nom_officiel").alias("name")
    skipped_zones = zones.filter(col("status") != STATUS_WRITTEN).select(
        join_key, "status", "n_features"
    )
    df = join_groups(
        prepared.drop("geometry_json").select("*", join_key),
        skipped_zones,
        ["name"],
        "n_features",
        "left",
    )
    return rejected_rows(
        df.withColumn("reason", coalesce("reason", "status")).drop(
            *skipped_zones.columns
        )
    )


def _write_versions(zones: DataFrame, folder: str) -> None:
    write_index(zones, folder, "nom_officiel", struct(*_VERSION_FIELDS), VERSIONS_FILE)


def _read_versions(spark: SparkSession, folder: str) -> DataFrame:
    versions = read_index(
        spark,
        folder,
        "struct<slug string, n_features long, digest string>",
        VERSIONS_FILE,
    )
    return versions.toDF("nom_officiel", "before")


def _diff_versions(versions: DataFrame, writable_zones: DataFrame) -> DataFrame:
    """Compare stored versions with current zones. A zero-feature entry marks a file an interrupted run was adding."""
    before = col("before")
    action = (
        when(isnull("slug"), "removed")
        .when(before.isNull() | (before.n_features == 0), "added")
        .when(
            (before.digest == col("digest")) & (before.n_features == col("n_features")),
            "kept",
        )
        .otherwise("rewritten")
    )
    return versions.join(writable_zones, "nom_officiel", "full").select(
        "nom_officiel",
        coalesce("slug", before.slug).alias("slug"),
        action.alias("action"),
        coalesce(before.n_features, lit(0)).alias("n_before"),
        coalesce("n_features", lit(0)).alias("n_features"),
        "digest",
    )
