"""Definitions shared by all plans: crop labels, cover groups and map feature properties."""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from arpent.functions.measures import to_hectares
from arpent.functions.text import code_prefix, short_label
from arpent.operators.labels import enrich_features, label_classes

# Defaults for missing labels. A missing crop name falls back to the crop code.
UNCLASSIFIED = "Non classé"
DEFAULT_LABELS = {
    "num_chapitre": "0",
    "nom_chapitre": UNCLASSIFIED,
    "categorie_surf_agricole": "NC",
}

# Catch-all labels for minor crop families and minor crops.
OTHER_CHAPTERS = "Autres"
OTHER_CROPS = "Autres cultures (< 1 % chacune)"

# Manually chosen short names for crop families.
CHAPTER_ALIASES = {
    "Herbages semés, regains et mélanges de courte durée": "Herbages semés"
}

# Initial selection for single-commune views.
DEFAULT_COMMUNE = "Quervalle-l'Étang"


class LayerColumns(NamedTuple):
    """A layer's ID column and its code columns, keyed by one-letter map property name (`k` is the class)."""

    id: str
    codes: Mapping[str, str]

    def mapped(self) -> list[str]:
        """Return the columns needed to build a map feature."""
        return [self.id, *self.codes.values(), "area", "geom"]

    def properties(self) -> dict[str, Column]:
        """Return the map feature properties: the codes and `s`, the area in hectares rounded to three decimals."""
        return {
            **{key: col(name) for key, name in self.codes.items()},
            "s": to_hectares("area", digits=3),
        }


PARCEL_COLUMNS = LayerColumns("parcel_id", {"k": "code_cultu"})
COVER_COLUMNS = LayerColumns("polygon_id", {"k": "cs24", "u": "us24"})
LAYER_COLUMNS = {"parcels": PARCEL_COLUMNS, "land_cover": COVER_COLUMNS}


def join_all_entries(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join rows to all dictionary entries matching `code_cultu`. Duplicate dictionary codes fan out the rows."""
    defaults = {"nom_culture": col("code_cultu"), **DEFAULT_LABELS}
    return label_classes(df, dictionary, "code_cultu", "code_culture", defaults)


def join_last_entry(
    df: DataFrame, dictionary: DataFrame, no_chapter: str | None = UNCLASSIFIED
) -> DataFrame:
    """Join rows to the last dictionary entry matching `code_cultu`, preserving the row count."""
    defaults = {"nom_culture": col("code_cultu"), "nom_chapitre": no_chapter}
    return enrich_features(
        df, dictionary, "code_cultu", "code_culture", "sheet_row", defaults
    )


def chapter_label(
    chapter_col: str, aliases: Mapping[str, str] = CHAPTER_ALIASES
) -> Column:
    """Shorten a crop family name to fit in a legend."""
    return short_label(chapter_col, limit=32, keep=30, aliases=aliases)


def commune() -> Column:
    """Return the commune name column, aliased to `commune` for reports."""
    return col("nom_officiel").alias("commune")


def cover_group(code_col: str = "cs24") -> Column:
    """Return the top level of a cover code, aliased to `cs_top` for reports."""
    return code_prefix(code_col).alias("cs_top")


def n_polygones() -> Column:
    """Return the count column of land-cover totals, aliased to `n_polygones` for reports."""
    return col("n").alias("n_polygones")


def surface_ha() -> Column:
    """Return the aggregated `area` in hectares, or null if no input row had an area."""
    return to_hectares("area").alias("surface_ha")


def fill_missing_area(totals: DataFrame) -> DataFrame:
    """Replace null `area` totals with zero."""
    return totals.withColumn("area", coalesce("area", lit(0.0)))


def for_each_layer(
    layers: Mapping[str, DataFrame],
    build_report: Callable[[DataFrame, LayerColumns], DataFrame],
) -> DataFrame:
    """Apply `build_report` to each layer and union the results, adding a `layer` column."""
    return union_layers(
        {
            name: build_report(layer, LAYER_COLUMNS[name])
            for name, layer in layers.items()
        }
    )


def union_layers(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-layer reports that have the same columns, adding a `layer` column."""
    tagged_reports = (
        df.select(lit(name).alias("layer"), "*") for name, df in reports.items()
    )
    return reduce(DataFrame.unionByName, tagged_reports)
