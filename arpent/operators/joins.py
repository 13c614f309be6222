"""Helpers for joining large tables to derived tables whose size the planner cannot estimate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from arpent.scratch import checkpoint

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 500_000


def broadcast_if_small(lookup: DataFrame, n_items: Column | None = None) -> DataFrame:
    """Checkpoint a narrow table and add a broadcast hint if its row count is within the limit.

    A row containing arrays counts as `n_items` rows. Larger tables fall back to a shuffle join, where adaptive query
    execution splits skewed keys.
    """
    lookup = checkpoint(lookup)
    size = (
        lookup.count()
        if n_items is None
        else lookup.agg(F.sum(n_items)).first()[0] or 0
    )
    return broadcast(lookup) if size <= MAX_BROADCAST_ROWS else lookup


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
    n_items: int = 1,
) -> DataFrame:
    """Join `df` to a materialized table with one row per group, whose `size` column holds the group's row count.

    A small `groups` table is broadcast, with each row counting as `n_items` rows if it contains an array. Otherwise
    large groups are salted in proportion to their size to avoid skew.
    """
    if groups.count() * n_items <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(groups), list(keys), how)
    n_salts = greatest(ceil(col(size) / ROWS_PER_SALT), lit(1))
    skewed_keys = broadcast_if_small(
        groups.filter(n_salts > 1).select(*keys, n_salts.alias("_n_salts"))
    )
    salt = when(isnull("_n_salts"), 0).otherwise(
        pmod(xxhash64(*df.columns), "_n_salts")
    )
    salted = df.join(skewed_keys, list(keys), "left").withColumn("_salt", salt)
    replicated = groups.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_n_salts", "_salt")


def join_with_nulls(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on `keys`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
