"""Listings shown beside a commune's map, built from the features of the map file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
)

from arpent.functions.columns import ascending, ranking_sort_keys
from arpent.functions.geojson import flatten_coordinates, get_feature_coordinates
from arpent.operators.aggregates import get_distinct_values
from arpent.operators.labels import assign_category_slots
from arpent.operators.ranking import rank_classes
from arpent.plans.vocabulary import (
    OTHER_CHAPTERS,
    chapter_label,
    commune,
    join_last_entry,
)


def parcel_table(
    features: DataFrame,
    dictionary: DataFrame,
    keep_cols: Sequence[str],
    aliases: Mapping[str, str],
) -> DataFrame:
    """Return parcel features with their crop name, short crop family label and area in hectares."""
    labelled = join_last_entry(
        features.withColumnRenamed("k", "code_cultu"),
        dictionary,
        no_chapter=OTHER_CHAPTERS,
    )
    chapter = chapter_label("nom_chapitre", aliases).alias("chapitre")
    return labelled.select(
        *keep_cols, "code_cultu", "nom_culture", chapter, col("s").alias("surface_ha")
    )


def zone_parcel_list(
    features: DataFrame, dictionary: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """List the parcels in each file, ranked by descending area."""
    return parcel_table(
        _rank_by_area_in_file(features),
        dictionary,
        ["file_id", "pos", "commune"],
        aliases,
    )


def zone_cover_list(features: DataFrame) -> DataFrame:
    """List the land-cover polygons in each file, ranked by descending area."""
    polygons = _rank_by_area_in_file(features).select(
        "file_id", "pos", "commune", "k", "u", "s"
    )
    return polygons.withColumnsRenamed({"k": "cs", "u": "us", "s": "surface_ha"})


def coloured_features(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add crop labels and a palette index (`slot`) to parcel features.

    The index is the crop family's rank by name. Unmatched families get the index after the last one.
    """
    labelled = join_last_entry(
        features.withColumnRenamed("k", "code_cultu"), dictionary
    )
    chapters = get_distinct_values(dictionary, "nom_chapitre")
    coloured = assign_category_slots(
        labelled,
        col("nom_chapitre"),
        chapters,
        "nom_chapitre",
        ascending("nom_chapitre"),
    )
    slot = (
        coalesce("slot", chapters.agg(count("*") + 1).scalar())
        .cast("int")
        .alias("slot")
    )
    return coloured.select(
        "file_id",
        "feature_no",
        "nom_culture",
        "nom_chapitre",
        col("s").alias("surface_ha"),
        slot,
    )


def file_bounds(collections: DataFrame) -> DataFrame:
    """Compute the feature count and bounding box of each successfully parsed file."""
    files = collections.withColumn("n_features", array_size("features"))
    features = files.select(
        "file_id", commune(), "n_features", explode_outer("features").alias("feature")
    )
    coords = features.withColumn(
        "pair",
        explode_outer(flatten_coordinates(get_feature_coordinates(col("feature")))),
    )
    lon, lat = col("pair")[0], col("pair")[1]
    bounds = coords.groupBy("file_id", "commune").agg(
        F.max("n_features").alias("n_features"),
        F.min(lon).alias("west"),
        F.min(lat).alias("south"),
        F.max(lon).alias("east"),
        F.max(lat).alias("north"),
    )
    return bounds.filter(isnotnull("n_features"))


def _rank_by_area_in_file(features: DataFrame) -> DataFrame:
    """Rank features by area within each file. Each file was a single column value, so its features fit in one task."""
    ranked = rank_classes(features, ranking_sort_keys("s", "feature_no"), ["file_id"])
    return ranked.withColumn("pos", col("pos").cast("int")).withColumnRenamed(
        "nom_officiel", "commune"
    )
