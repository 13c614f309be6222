"""Row filters and column projections."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnotnull,
    lit,
    regexp_replace,
    try_divide,
)

from arpent.functions.columns import ColumnOrName, as_column
from arpent.functions.text import fold_case

MAJOR_SHARE = 0.01


def project_layer(
    df: DataFrame, columns: Mapping[str, ColumnOrName], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then each column, struct field or expression in `columns`, aliased to its key."""
    return df.select(
        *keep, *(as_column(source).alias(name) for name, source in columns.items())
    )


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, the filter is pushed down to the Parquet reader."""
    for column in columns:
        df = df.filter(isnotnull(column))
    return df


def filter_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where `column` equals `value`, which is treated as a literal and needs no escaping."""
    return df.filter(col(column) == lit(value))


def filter_by_text(
    df: DataFrame, fields: Sequence[str], text: str | Column
) -> DataFrame:
    """Keep rows whose space-joined `fields` contain the trimmed `text` (case-insensitive, accent-sensitive)."""
    searchable_text = concat_ws(" ", *(coalesce(field, lit("")) for field in fields))
    search_term = regexp_replace(lit(text), r"(?U)^\s+|\s+$", "")
    return df.filter(fold_case(searchable_text).contains(fold_case(search_term)))


def flag_major(
    classes: DataFrame, measure: str, min_share: float = MAJOR_SHARE
) -> DataFrame:
    """Add `is_major` to per-class totals: true if the class has at least `min_share` of a positive grand total."""
    total = F.sum(measure).over(Window.partitionBy())
    return classes.withColumn(
        "is_major",
        ((total > 0) & (try_divide(measure, total) >= min_share)).eqNullSafe(True),
    )


def major_classes(
    classes: DataFrame, measure: str, min_share: float = MAJOR_SHARE
) -> DataFrame:
    """Return the classes with at least `min_share` of the total `measure`. There are at most 1 / `min_share`."""
    return flag_major(classes, measure, min_share).filter("is_major").drop("is_major")


def exclude_major_classes(df: DataFrame, major_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose class is not in `major_df`, including rows with a null class."""
    return df.join(major_df, key, "left_anti")


def flag_selection(
    df: DataFrame, key: str, selected_class: str | Column, major_df: DataFrame
) -> DataFrame:
    """Add `is_picked` for rows of the selected class and `is_minor` for rows whose class is not in `major_df`."""
    major_keys = major_df.agg(collect_list(key)).scalar()
    is_picked = col(key) == lit(selected_class)
    is_major = array_contains(major_keys, col(key))
    return df.withColumns(
        {
            "is_picked": is_picked.eqNullSafe(True),
            "is_minor": ~is_major.eqNullSafe(True),
        }
    )
