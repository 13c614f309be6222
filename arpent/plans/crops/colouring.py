"""Parcel colouring and highlighting for the full-layer map, which shows every parcel that has a geometry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, least, lit, when

from arpent.functions.columns import ranking_sort_keys
from arpent.functions.measures import (
    dominant_class,
    share_of_total_or_zero,
    to_hectares,
)
from arpent.operators.aggregates import area_by
from arpent.operators.labels import assign_category_slots
from arpent.operators.ranking import major_with_other
from arpent.operators.selection import (
    drop_missing,
    flag_selection,
    major_classes,
    exclude_major_classes,
)
from arpent.plans.crops.statistics import (
    N_MAIN_CHAPTERS,
    chapter_totals,
    crop_name_totals,
)
from arpent.plans.vocabulary import (
    OTHER_CROPS,
    surface_ha,
    join_all_entries,
    join_last_entry,
)
from arpent.scratch import checkpoint


def parcel_map_slots(
    parcels: DataFrame, dictionary: DataFrame, n_main: int = N_MAIN_CHAPTERS
) -> DataFrame:
    """Assign each parcel a palette index: its chapter's area rank, capped at `n_main + 1`, or 0 for unknown codes."""
    labelled = join_last_entry(
        drop_missing(parcels, "geom"), dictionary, no_chapter=None
    )
    sort_keys = ranking_sort_keys("area", "nom_chapitre")
    ranked = assign_category_slots(
        labelled,
        col("nom_chapitre"),
        chapter_totals(parcels, dictionary),
        "nom_chapitre",
        sort_keys,
    )
    slot = when(isnull("sheet_row"), 0).otherwise(least("slot", lit(n_main + 1)))
    return ranked.select("parcel_id", "code_cultu", "nom_chapitre", slot.alias("slot"))


def highlight_parcels(
    parcels: DataFrame, dictionary: DataFrame, selected_crop: str | None = None
) -> DataFrame:
    """Flag parcels that match the selected crop (by default the largest by area) and those with a minor crop."""
    name_totals = checkpoint(crop_name_totals(parcels, dictionary))
    selection = (
        name_totals.agg(dominant_class("nom_culture", "area")).scalar()
        if selected_crop is None
        else selected_crop
    )
    labelled = join_last_entry(drop_missing(parcels, "geom"), dictionary).select(
        "parcel_id", "nom_culture"
    )
    return flag_selection(
        labelled, "nom_culture", selection, major_classes(name_totals, "area")
    )


def minor_crop_codes(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return totals for each code highlighted by the minor crops option, including the null code."""
    code_totals = join_last_entry(
        area_by(drop_missing(parcels, "geom"), ["code_cultu"]), dictionary
    )
    minor_codes = exclude_major_classes(
        code_totals,
        major_classes(crop_name_totals(parcels, dictionary), "area"),
        "nom_culture",
    )
    return minor_codes.select("code_cultu", "nom_culture", "n", surface_ha())


def selection_stats(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the parcels highlighted by each crop picker option and sum their hectares, rounded as on the map."""
    has_geometry = isnotnull("geom")
    map_aggs = count_if(has_geometry).alias("n_mapped"), F.sum(
        when(has_geometry, to_hectares("area", 3))
    ).alias("s")
    entry_totals = join_all_entries(
        area_by(parcels, ["code_cultu"], *map_aggs), dictionary
    )

    # Every dictionary entry for a code adds to its crop name's area, but the map uses only the code's last entry.
    is_last = col("sheet_row").eqNullSafe(
        F.max("sheet_row").over(Window.partitionBy("code_cultu"))
    )
    name_totals = (
        entry_totals.withColumn("is_last", is_last)
        .groupBy(col("nom_culture").alias("choice"))
        .agg(
            F.sum(when(isnotnull("code_cultu"), col("area"))).alias("area"),
            F.sum(when(col("is_last"), col("n_mapped"))).alias("n"),
            F.sum(when(col("is_last"), col("s"))).alias("surface"),
        )
        .withColumn("part", share_of_total_or_zero("surface"))
    )
    return major_with_other(name_totals, "choice", "area", OTHER_CROPS).drop("area")
