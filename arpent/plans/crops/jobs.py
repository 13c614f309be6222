"""Entry points for the crop statistics."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from arpent.operators.aggregates import count_by
from arpent.plans.crops import colouring, statistics
from arpent.plans.vocabulary import CHAPTER_ALIASES, DEFAULT_COMMUNE
from arpent.scratch import output_path
from arpent.sources.json_arrays import write_json_array
from arpent.sources.schemas import CROP_DICTIONARY
from arpent.sources.tables import from_records, load, load_crops

SEARCH_TEXTS = (" D'ÉTÉ ", "d'ete", "hiver grains", "")


def crop_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `stats-culture.json`: one labelled row per crop code, with its parcels, hectares and share.

    Dashboards draw from this small file and never load the layer. Parcels without a code have a row too.
    """
    stats = statistics.crop_stats(*load_crops(spark, data_dir, "area"))
    return write_json_array(stats, output_path(spark, out_dir, "stats-culture.json"))


def label_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join parcels to the crop dictionary to produce a denormalized table.

    All parcels are kept: an unknown code gets default labels, and a code listed twice produces two rows.
    """
    return statistics.label_parcels(
        *load_crops(spark, data_dir, "parcel_id", "nom_officiel", "area")
    )


def secondary_crop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels by `culture_d2`, including nulls.

    This shows how often a second secondary crop is declared.
    """
    return count_by(load(spark, data_dir, "parcels", "culture_d2"), ["culture_d2"])


def class_volume(
    spark: SparkSession, data_dir: str, key: str = "culture_d1"
) -> DataFrame:
    """Build a frequency table with percentages for a categorical column, most frequent value first.

    Useful for profiling a column that has no dictionary. Null values are excluded.
    """
    return statistics.class_volume(load(spark, data_dir, "parcels", key), key)


def class_surface(
    spark: SparkSession, data_dir: str, key: str = "culture_d1", geom: str = "geom"
) -> DataFrame:
    """Rank the values of a categorical column by total geometry area in square metres.

    The stored area is not used, so the result can also validate figures derived from it.
    """
    return statistics.class_surface(
        load(spark, data_dir, "parcels", key, geom), key, geom
    )


def crop_counts(
    spark: SparkSession, data_dir: str, records: Iterable[Mapping] | None = None
) -> DataFrame:
    """Rank crops by parcel count.

    Labels come from the stored dictionary unless `records` supplies an alternative one.
    """
    if records is None:
        return statistics.crop_counts(*load_crops(spark, data_dir, "area"))
    parcels = load(spark, data_dir, "parcels", "code_cultu", "area")
    return statistics.crop_counts(
        parcels, from_records(spark, records, CROP_DICTIONARY)
    )


def crop_surfaces(spark: SparkSession, data_dir: str, search: str = "") -> DataFrame:
    """Rank crops by hectares, with their shares of total area and parcel count.

    Comparing the two shares distinguishes field crops from those grown in many small plots. `search` filters rows as in
    `crop_search`, without changing ranks or shares.
    """
    return statistics.crop_surfaces(*load_crops(spark, data_dir, "area"), search)


def crop_search(
    spark: SparkSession, data_dir: str, search_texts: Sequence[str] = SEARCH_TEXTS
) -> DataFrame:
    """Filter the rows of `crop_counts` by each search text, like a table's search box.

    Matching is case-insensitive but accent-sensitive. Shares are relative to the unfiltered table.
    """
    return statistics.crop_search(*load_crops(spark, data_dir, "area"), search_texts)


def crop_name_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hectares by crop name rather than code, and flag names with at least 1% of the area as major.

    Each major crop has its own option in the map's crop picker.
    """
    return statistics.crop_name_surface(*load_crops(spark, data_dir, "area"))


def chapter_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geometry areas and parcel counts by chapter.

    Unlike `chapter_composition`, this does not rely on the stored area.
    """
    return statistics.chapter_surface(*load_crops(spark, data_dir, "geom"))


def chapter_composition(
    spark: SparkSession, data_dir: str, aliases: Mapping[str, str] = CHAPTER_ALIASES
) -> DataFrame:
    """Build the chapter bar chart data: the top seven chapters and an "other" row.

    The "other" row is included even when empty, to keep colours and legend stable. `aliases` maps chapter names to
    custom short labels; other long names are truncated.
    """
    return statistics.chapter_composition(
        *load_crops(spark, data_dir, "area"), aliases=aliases
    )


def top_crops_by_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 crops by area in each chapter.

    `chapter_pos` gives the order of the chapters in the selector.
    """
    return statistics.top_crops_by_chapter(*load_crops(spark, data_dir, "area"))


def zone_breakdown(
    spark: SparkSession, data_dir: str, commune: str = DEFAULT_COMMUNE
) -> DataFrame:
    """Sum hectares by crop name for one commune.

    The commune name must match exactly; the filter is pushed down to the Parquet reader.
    """
    return statistics.zone_breakdown(
        *load_crops(spark, data_dir, "nom_officiel", "area"), commune
    )


def top_crops_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 crops by area in each commune, with axis labels.

    This computes `zone_breakdown` for all communes in one scan, limited to the rows a chart can show.
    """
    return statistics.top_crops_by_zone(
        *load_crops(spark, data_dir, "nom_officiel", "area")
    )


def approx_parcel_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of parcel area per crop using quantile sketches.

    These show each crop's typical parcel sizes and help identify outliers.
    """
    return statistics.approx_parcel_sizes(
        load(spark, data_dir, "parcels", "code_cultu", "area")
    )


def parcel_map_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a palette index to each parcel.

    The seven largest chapters get 1 to 7, other codes in the dictionary get 8, and unknown codes get 0 (grey).
    """
    return colouring.parcel_map_slots(
        *load_crops(spark, data_dir, "parcel_id", "area", "geom")
    )


def highlight_parcels(
    spark: SparkSession, data_dir: str, selected_crop: str | None = None
) -> DataFrame:
    """Flag parcels that match the selected crop and those that match the minor crops option.

    `selected_crop` defaults to the crop with the largest area.
    """
    return colouring.highlight_parcels(
        *load_crops(spark, data_dir, "parcel_id", "area", "geom"), selected_crop
    )


def minor_crop_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes grouped under the crop picker's minor crops option.

    Useful for finding misspelt and missing codes, which fall into this group.
    """
    return colouring.minor_crop_codes(
        *load_crops(spark, data_dir, "parcel_id", "area", "geom")
    )


def selection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the caption for each crop picker option: parcel count, hectares and area share.

    Hectares are rounded as in the map files before summing, so the caption is consistent with the map.
    """
    return colouring.selection_stats(
        *load_crops(spark, data_dir, "parcel_id", "area", "geom")
    )
