"""Cluster communes into farming types by their crop family area shares."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

from arpent.operators.aggregates import area_by, roll_up
from arpent.operators.clustering import k_means
from arpent.operators.selection import drop_missing
from arpent.plans.vocabulary import UNCLASSIFIED, commune, surface_ha, join_last_entry

N_TYPES = 5


def chapter_shares(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build a `profile` vector of crop family shares, ordered by family name, for each commune with positive area."""
    labelled = join_last_entry(
        area_by(drop_missing(parcels, "nom_officiel"), [commune(), "code_cultu"]),
        dictionary,
    )
    areas = map_from_entries(collect_list(struct("nom_chapitre", "area"))).alias(
        "areas"
    )
    zones = roll_up(
        roll_up(labelled.repartition("commune"), ["commune", "nom_chapitre"]),
        ["commune"],
        areas,
    )

    chapters = dictionary.agg(
        sort_array(array_union(collect_set("nom_chapitre"), lit([UNCLASSIFIED])))
    )
    profile = transform(
        "chapters", lambda name: coalesce(col("areas")[name], lit(0.0)) / col("area")
    )
    zones = zones.filter(col("area") > 0).withColumn("chapters", chapters.scalar())
    return zones.select("commune", surface_ha(), profile.alias("profile"))


def zone_typology(
    parcels: DataFrame, dictionary: DataFrame, n_types: int = N_TYPES
) -> DataFrame:
    """Return each commune's cluster and the distance from its profile to the centroid."""
    return k_means(chapter_shares(parcels, dictionary), "profile", n_types).drop(
        "profile"
    )
