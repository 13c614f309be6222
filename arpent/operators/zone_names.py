"""Map zone names to output file slugs and detect collisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

from arpent.functions.text import file_slug, name_slug
from arpent.operators.ranking import number_rows, sort_rows


def zone_manifest(
    zones: DataFrame, name_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `pos` (in code point order), `file_slug` and `name_slug` to distinct zone names."""
    numbered = number_rows(sort_rows(zones, *partition_cols, name_col), partition_cols)
    return numbered.withColumns(
        {"file_slug": file_slug(name_col), "name_slug": name_slug(name_col)}
    )


def assign_slugs(
    zones: DataFrame, name_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the file `slug` and `n_names`, the number of names sharing that slug, to distinct zone names."""
    names_per_slug = count("*").over(Window.partitionBy(*partition_cols, "slug"))
    return zones.withColumn("slug", file_slug(name_col)).withColumn(
        "n_names", names_per_slug
    )


def slug_collisions(
    zones: DataFrame, name_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct zone names that share a slug and would be written to the same file."""
    return assign_slugs(zones, name_col, partition_cols).filter(col("n_names") > 1)
