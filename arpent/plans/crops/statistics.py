"""Crop statistics. Parcels are aggregated by code before the dictionary join, so labels are looked up once per code."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    lit,
    percentile_approx,
)

from arpent.functions.columns import ranking_sort_keys
from arpent.functions.measures import share_of_total_or_zero, share_of_total
from arpent.functions.text import short_label
from arpent.operators.aggregates import area_by, count_by, geometry_area_by, roll_up
from arpent.operators.ranking import rank_classes, top_k_per_group, top_n_with_other
from arpent.operators.selection import (
    drop_missing,
    filter_equal,
    flag_major,
    filter_by_text,
)
from arpent.plans.vocabulary import (
    CHAPTER_ALIASES,
    OTHER_CHAPTERS,
    fill_missing_area,
    chapter_label,
    commune,
    surface_ha,
    join_all_entries,
)
from arpent.sources.schemas import DICTIONARY_COLUMNS

NAME_COLUMNS = ["nom_culture", "nom_chapitre"]
CODE_AND_NAME_COLUMNS = ["code_cultu", *NAME_COLUMNS]
CODE_AND_LABEL_COLUMNS = [
    "code_cultu",
    "nom_culture",
    "num_chapitre",
    "nom_chapitre",
    "categorie_surf_agricole",
]

# Number of chapters with a dedicated colour, and number of crops shown in a bar chart.
N_MAIN_CHAPTERS = 7
N_CHARTED_CROPS = 12


def label_parcels(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Label each parcel with every dictionary entry for its code, and add its area in hectares."""
    columns = [
        "parcel_id",
        "sheet_row",
        "code_cultu",
        "nom_officiel",
        *DICTIONARY_COLUMNS[1:],
    ]
    return join_all_entries(parcels, dictionary).select(*columns, surface_ha())


def totals_by_label(
    parcels: DataFrame,
    dictionary: DataFrame,
    label_cols: Sequence[str],
    totalled: bool = False,
) -> DataFrame:
    """Aggregate parcels by `label_cols`. Set `totalled` if `parcels` is already aggregated at a finer grain."""
    aggregate = roll_up if totalled else area_by
    return roll_up(
        join_all_entries(aggregate(parcels, ["code_cultu"]), dictionary), label_cols
    )


def crop_name_totals(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Aggregate parcels by crop name, excluding those with a null code."""
    return totals_by_label(
        drop_missing(parcels, "code_cultu"), dictionary, ["nom_culture"]
    )


def chapter_totals(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Aggregate all parcels by chapter."""
    return fill_missing_area(totals_by_label(parcels, dictionary, ["nom_chapitre"]))


def crop_stats(
    parcels: DataFrame, dictionary: DataFrame, totalled: bool = False
) -> DataFrame:
    """Compute parcel count, hectares and area share per labelled code, including the null code.

    Set `totalled` if `parcels` is already aggregated by `code_cultu` and any other keys.
    """
    crop_totals = totals_by_label(
        parcels, dictionary, CODE_AND_LABEL_COLUMNS, totalled
    ).select(
        *CODE_AND_LABEL_COLUMNS,
        col("n").alias("n_parcelles"),
        surface_ha(),
        share_of_total("area").alias("part_surface"),
    )
    return rank_classes(
        crop_totals, ranking_sort_keys("surface_ha", *CODE_AND_LABEL_COLUMNS)
    ).orderBy("pos")


def class_volume(layer: DataFrame, key: str) -> DataFrame:
    """Rank the values of a categorical column by row count, with percentages."""
    counts = count_by(drop_missing(layer, key), [key]).withColumn(
        "proportion", share_of_total("n", scale=100)
    )
    return rank_classes(counts, ranking_sort_keys("n", key))


def class_surface(layer: DataFrame, key: str, geom: str = "geom") -> DataFrame:
    """Rank the values of a categorical column by geometry area in square metres, with area and row count shares."""
    class_totals = geometry_area_by(drop_missing(layer, key), [key], geom).select(
        key,
        col("area").alias("surface"),
        share_of_total("area").alias("proportion_surface"),
        col("n").alias("nombre"),
        share_of_total("n").alias("proportion_nombre"),
    )
    return rank_classes(class_totals, ranking_sort_keys("surface", key))


def crop_counts(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rank crops by parcel count, with their share of all parcels that have a code."""
    crop_totals = totals_by_label(
        drop_missing(parcels, "code_cultu"), dictionary, CODE_AND_NAME_COLUMNS
    )
    crop_totals = crop_totals.select(
        *CODE_AND_NAME_COLUMNS, "n", share_of_total_or_zero("n").alias("part")
    )
    return rank_classes(crop_totals, ranking_sort_keys("n", *CODE_AND_NAME_COLUMNS))


def crop_search(
    parcels: DataFrame, dictionary: DataFrame, search_texts: Sequence[str]
) -> DataFrame:
    """Return the rows of `crop_counts` that match each search text. Shares are relative to the unfiltered table."""
    search_text = explode(array_distinct(lit(list(search_texts)))).alias("search_text")
    candidates = crop_counts(parcels, dictionary).drop("pos").select(search_text, "*")
    return filter_by_text(candidates, [*NAME_COLUMNS, "code_cultu"], col("search_text"))


def crop_surfaces(
    parcels: DataFrame, dictionary: DataFrame, search: str = ""
) -> DataFrame:
    """Rank crops by area, with area and parcel count shares, then filter by `search` if given."""
    crop_totals = totals_by_label(
        drop_missing(parcels, "code_cultu"), dictionary, CODE_AND_NAME_COLUMNS
    ).select(
        *CODE_AND_NAME_COLUMNS,
        "n",
        surface_ha(),
        share_of_total_or_zero("area").alias("part"),
        share_of_total_or_zero("n").alias("part_n"),
    )
    crop_totals = rank_classes(
        crop_totals, ranking_sort_keys("surface_ha", *CODE_AND_NAME_COLUMNS)
    )
    return (
        filter_by_text(crop_totals, [*NAME_COLUMNS, "code_cultu"], lit(search))
        if search
        else crop_totals
    )


def crop_name_surface(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rank crop names by area and flag the major ones. Codes that share a name are aggregated together."""
    name_totals = flag_major(crop_name_totals(parcels, dictionary), "area").select(
        "nom_culture", surface_ha(), "is_major"
    )
    return rank_classes(name_totals, ranking_sort_keys("surface_ha", "nom_culture"))


def chapter_surface(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rank chapters by hectares computed from parcel geometries."""
    chapters = roll_up(
        join_all_entries(geometry_area_by(parcels, ["code_cultu"]), dictionary),
        ["nom_chapitre"],
    )
    chapters = chapters.select(
        col("nom_chapitre").alias("famille"),
        col("n").alias("n_parcelles"),
        surface_ha(),
    )
    return rank_classes(chapters, ranking_sort_keys("surface_ha", "famille"))


def chapter_composition(
    parcels: DataFrame,
    dictionary: DataFrame,
    n: int = N_MAIN_CHAPTERS,
    aliases: Mapping[str, str] = CHAPTER_ALIASES,
) -> DataFrame:
    """Return the top `n` chapters by area and an "other" row, with legend labels."""
    return top_n_with_other(
        chapter_totals(parcels, dictionary), "nom_chapitre", "area", n, OTHER_CHAPTERS
    ).select(
        "pos",
        col("nom_chapitre").alias("chapitre"),
        chapter_label("nom_chapitre", aliases).alias("short_label"),
        col("n").alias("n_parcelles"),
        surface_ha(),
    )


def top_crops_by_chapter(
    parcels: DataFrame, dictionary: DataFrame, k: int = N_CHARTED_CROPS
) -> DataFrame:
    """Return the top `k` crops by area in each chapter, with the chapter's own area rank."""
    crop_totals = fill_missing_area(
        totals_by_label(parcels, dictionary, CODE_AND_LABEL_COLUMNS)
    )
    crop_totals = crop_totals.withColumn(
        "chapter_area", F.sum("area").over(Window.partitionBy("nom_chapitre"))
    )
    chapter_rank = (
        dense_rank()
        .over(Window.orderBy(*ranking_sort_keys("chapter_area", "nom_chapitre")))
        .cast("long")
    )
    crop_totals = crop_totals.withColumns(
        {"chapter_pos": chapter_rank, "n_parcelles": col("n")}
    )
    top_crops = top_k_per_group(
        crop_totals,
        ["nom_chapitre"],
        ranking_sort_keys("area", *CODE_AND_LABEL_COLUMNS),
        k,
    )
    return top_crops.select(
        "nom_chapitre",
        "pos",
        "chapter_pos",
        "code_cultu",
        "nom_culture",
        "n_parcelles",
        surface_ha(),
    )


def zone_breakdown(
    parcels: DataFrame, dictionary: DataFrame, commune_name: str
) -> DataFrame:
    """Rank the crops of one commune by area."""
    crop_totals = totals_by_label(
        filter_equal(parcels, "nom_officiel", commune_name), dictionary, NAME_COLUMNS
    )
    return rank_classes(
        crop_totals.select(*NAME_COLUMNS, "n", surface_ha()),
        ranking_sort_keys("surface_ha", *NAME_COLUMNS),
    )


def top_crops_by_zone(
    parcels: DataFrame, dictionary: DataFrame, k: int = N_CHARTED_CROPS
) -> DataFrame:
    """Return the top `k` crops by area in each commune, with labels truncated to fit a chart axis."""
    code_totals = area_by(
        drop_missing(parcels, "nom_officiel"), [commune(), "code_cultu"]
    )
    crop_totals = roll_up(
        join_all_entries(code_totals, dictionary).repartition("commune"),
        ["commune", *NAME_COLUMNS],
    )
    top_crops = top_k_per_group(
        crop_totals.select("*", surface_ha()),
        ["commune"],
        ranking_sort_keys("surface_ha", *NAME_COLUMNS),
        k,
    )
    axis_label = short_label(coalesce("nom_culture", lit("")), limit=42, keep=41)
    return top_crops.select(
        "commune",
        "pos",
        *NAME_COLUMNS,
        axis_label.alias("axis_label"),
        "n",
        "surface_ha",
    )


def approx_parcel_sizes(
    parcels: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the stored area per code, using mergeable sketches with at most 0.05% rank error."""
    quantiles = percentile_approx(
        "area", [percentile / 100 for percentile in percentiles], accuracy=2_000
    )
    size_stats = (
        drop_missing(parcels, "area")
        .groupBy("code_cultu")
        .agg(count("*").alias("n"), quantiles.alias("sizes"))
    )
    return size_stats.select(
        "code_cultu",
        "n",
        *(col("sizes")[i].alias(f"p{p}_m2") for i, p in enumerate(percentiles)),
    )
