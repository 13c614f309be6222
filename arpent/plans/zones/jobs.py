"""Job entry points for commune-level reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arpent.operators import aggregates, zone_names
from arpent.operators.aggregates import count_by, get_distinct_values
from arpent.operators.ranking import sort_rows
from arpent.operators.selection import drop_missing
from arpent.plans.cover.jobs import cover_stats
from arpent.plans.crops.jobs import crop_stats
from arpent.plans.vocabulary import commune, for_each_layer, union_layers
from arpent.plans.zones import profiles
from arpent.scratch import new_scratch_path, output_path
from arpent.session import run_concurrently
from arpent.sources.json_arrays import write_json_array
from arpent.sources.schemas import HISTORY_COLUMNS
from arpent.sources.tables import load, load_crops, load_layers


def zone_crop_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `stats-commune.json`: per commune, how much is farmed, how variedly, with what above all, and where.

    The position is the mean of the stored envelopes, so no outline is read.
    """
    profile = sort_rows(_crop_profiles(spark, data_dir), "commune", "departement")
    return write_json_array(profile, output_path(spark, out_dir, "stats-commune.json"))


def zone_cover_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `stats-commune-ocs.json`: per commune, its mapped land, number of codes, leading group and position.

    The position is the mean of the stored envelopes, so no outline is read.
    """
    profile = _cover_profiles(spark, data_dir)
    return write_json_array(
        sort_rows(profile, "commune"),
        output_path(spark, out_dir, "stats-commune-ocs.json"),
    )


def layer_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the four statistics files, then aggregate them into each dashboard's summary metrics.

    Aggregating the files rather than the source layers keeps the metrics consistent with the dashboard charts.
    """
    out_dir = out_dir or new_scratch_path(spark)
    stats_jobs = crop_stats, zone_crop_profile, cover_stats, zone_cover_profile
    results = run_concurrently(
        spark, *(partial(job, spark, data_dir, out_dir) for job in stats_jobs)
    )
    crops, crop_zones, covers, cover_zones = results
    totals = {
        "parcels": aggregates.layer_totals(crops, crop_zones, "n_parcelles"),
        "land_cover": aggregates.layer_totals(covers, cover_zones, "n_polygones"),
    }
    return union_layers(totals).withColumnRenamed("n_zones", "n_communes")


def overview_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overview map coordinates for each layer's communes, centred on that layer's mean position.

    `x` is corrected for meridian convergence so that a plain scatter plot is not distorted.
    """
    return profiles.overview_maps(
        _crop_profiles(spark, data_dir), _cover_profiles(spark, data_dir)
    )


def zone_farm_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of parcel area to land-cover area for each commune.

    A ratio above 1, or a commune missing from one layer, suggests duplicates or mismatched names.
    """
    return profiles.zone_farm_share(
        *load_layers(spark, data_dir, "nom_officiel", "area").values()
    )


def zone_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extent of each commune's land-cover geometries and validate the stored bounding boxes.

    A bounding box is invalid if it is incomplete or does not contain every vertex of its geometry.
    """
    return profiles.zone_extents(
        load(spark, data_dir, "land_cover", "nom_officiel", "bbox", "geom")
    )


def approx_zone_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of cover codes and histories, per commune and overall.

    A history is the combination of a polygon's land-cover and land-use codes across all years.
    """
    return profiles.approx_zone_diversity(
        load(spark, data_dir, "land_cover", "nom_officiel", *HISTORY_COLUMNS)
    )


def sample_map_preview(
    spark: SparkSession, data_dir: str, size: int = profiles.PREVIEW_SIZE
) -> DataFrame:
    """Sample `size` polygons per commune, with weights that scale the sample to the full layer.

    Sampling is hash-based and deterministic, so previews are stable across runs.
    """
    cover = load(
        spark, data_dir, "land_cover", "polygon_id", "nom_officiel", "cs24", "area"
    )
    return profiles.sample_map_preview(cover, size)


def zone_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered manifest of each layer's commune names with their file and URL slugs.

    File names and page URLs use different slug rules. `slugs_agree` is false where that would break a link.
    """
    layers = load_layers(spark, data_dir, "nom_officiel")
    names = for_each_layer(
        layers, lambda layer, _: get_distinct_values(layer, "nom_officiel")
    )
    manifest = zone_names.zone_manifest(
        names.select("layer", commune()), "commune", ["layer"]
    )
    return manifest.withColumn("slugs_agree", manifest.file_slug == manifest.name_slug)


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communes whose map files would overwrite each other because their slugs collide.

    Exports skip these communes, so run this first and correct the spellings.
    """
    layers = load_layers(spark, data_dir, "nom_officiel", "geom")
    counts = for_each_layer(
        layers,
        lambda layer, _: count_by(
            drop_missing(layer, "nom_officiel", "geom"), [commune()]
        ),
    )
    collisions = zone_names.slug_collisions(
        counts.withColumnRenamed("n", "n_rows"), "commune", ["layer"]
    )
    return collisions.select("layer", "commune", "slug", "n_names", "n_rows")


def _crop_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = "nom_officiel", "code_insee_du_departement", "area", "bbox"
    return profiles.zone_crop_profile(*load_crops(spark, data_dir, *columns))


def _cover_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.zone_cover_profile(
        load(spark, data_dir, "land_cover", "nom_officiel", "cs24", "area", "bbox")
    )
