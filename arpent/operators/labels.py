"""Lookup joins that add labels and colour slots to rows by class.

Lookup tables of labels get no broadcast hint: Spark checks their size and uses a shuffle join if they are too large.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from arpent.operators.joins import broadcast_if_small
from arpent.operators.ranking import last_per_key, rank_classes

Defaults = Mapping[str, str | Column]


def fill_default_labels(df: DataFrame, defaults: Defaults) -> DataFrame:
    """Fill nulls in each column of `defaults` with its default string or expression."""
    return df.withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )


def label_classes(
    df: DataFrame, lookup: DataFrame, code: str, key: str, defaults: Defaults
) -> DataFrame:
    """Left join each row to every lookup entry whose `key` equals its `code`, filling nulls from `defaults`."""
    return fill_default_labels(df.join(lookup, col(code) == col(key), "left"), defaults)


def enrich_features(
    df: DataFrame,
    lookup: DataFrame,
    code: str,
    key: str,
    order_by: str,
    defaults: Defaults,
) -> DataFrame:
    """Like `label_classes`, but avoid fan-out by keeping only the last lookup entry per key, by `order_by`."""
    return label_classes(
        df, last_per_key(lookup, [key], [order_by]), code, key, defaults
    )


def assign_category_slots(
    df: DataFrame,
    category: Column,
    categories: DataFrame,
    key: str,
    order_by: list[Column],
    n_slots: int | None = None,
) -> DataFrame:
    """Add `slot`, the 1-based rank of each row's category in `categories`, or null if it has no match.

    If `n_slots` is set, ranks beyond it wrap around to 1.
    """
    slot = col("pos") if n_slots is None else (col("pos") - 1) % n_slots + 1
    slots = rank_classes(categories, order_by).select(
        col(key).alias("_category"), slot.cast("int").alias("slot")
    )
    return df.join(
        broadcast_if_small(slots), category == col("_category"), "left"
    ).drop("_category")
