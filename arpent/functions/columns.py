"""Helpers for column references and sort keys."""

from pyspark.sql import Column
from pyspark.sql.functions import array, asc_nulls_last, col, desc_nulls_last, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def ascending(*columns: ColumnOrName) -> list[Column]:
    """Return ascending sort keys with nulls last. Strings sort by code point."""
    return [asc_nulls_last(column) for column in columns]


def ranking_sort_keys(
    measure: ColumnOrName, *tie_breakers: ColumnOrName
) -> list[Column]:
    """Return sort keys for a ranking: the measure descending, then the tie-breakers ascending, all with nulls last."""
    return [desc_nulls_last(measure), *ascending(*tie_breakers)]


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression so the optimizer does not inline it into later filters and joins."""
    return explode(array(expr))
