"""Sampling and approximate aggregates with a bounded cost per group, regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    least,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from arpent.functions.columns import ascending
from arpent.operators.aggregates import count_by
from arpent.operators.joins import join_with_nulls
from arpent.operators.ranking import top_k_per_group

# A sketch is exact up to 2 ** 14 distinct values; beyond that its standard error is 0.8%.
SKETCH_BITS = 14


def sample_per_group(
    df: DataFrame, group_column: str, id_column: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows per group, adding the group's row count `n` and each row's sampling `weight`.

    The rows with the smallest id hashes are selected, so the sample is uniform and independent of row order.
    """
    top_k_df = top_k_per_group(
        df, [group_column], ascending(xxhash64(lit(seed), id_column), id_column), size
    ).drop("pos")
    sample_df = join_with_nulls(top_k_df, count_by(df, [group_column]), [group_column])
    return sample_df.withColumn("weight", col("n") / least("n", lit(size)))


def null_safe_hash(columns: Sequence[str]) -> Column:
    """Hash columns to count their distinct combinations. Unlike a plain hash, this encodes which ones are null."""
    return xxhash64(*map(isnull, columns), *columns)


def distinct_sketch(value: Column) -> Column:
    """Aggregate a group's distinct non-null values into a theta sketch."""
    return theta_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def distinct_estimate(sketch_column: str) -> Column:
    """Aggregate a group's sketches into an estimated distinct count."""
    return theta_sketch_estimate(theta_union_agg(sketch_column, SKETCH_BITS))
