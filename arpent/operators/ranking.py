"""Sorting, row numbering and top-k. All orderings are total, so results do not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from arpent.functions.columns import ascending, ranking_sort_keys
from arpent.functions.measures import sum_or_zero
from arpent.operators.joins import broadcast_if_small, join_with_nulls
from arpent.operators.selection import MAJOR_SHARE, flag_major
from arpent.scratch import checkpoint


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Sort rows by `keys` in ascending order, nulls last."""
    return df.orderBy(*ascending(*keys))


def rank_classes(
    classes: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add `pos`, the 1-based row number within each group.

    Each group is sorted in a single task, so its size must be bounded, e.g. by a code list. For groups that grow with
    the data, use `number_rows`.
    """
    return classes.withColumn(
        "pos",
        F.row_number()
        .over(Window.partitionBy(*partition_by).orderBy(*order_by))
        .cast("long"),
    )


def number_rows(
    sorted_df: DataFrame, partition_by: Sequence[str] = (), output_column: str = "pos"
) -> DataFrame:
    """Add a 1-based row number within each group. The input must be sorted with `partition_by` as the leading keys.

    Sorting spreads a large group over many partitions. Rows are numbered locally, then offset by per-partition counts.
    """
    indexed = checkpoint(
        sorted_df.withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    counts = indexed.groupBy(*partition_by, "_part").agg(
        count("*").alias("_n"), F.max("_row").alias("_last")
    )
    running_count = F.sum("_n").over(Window.partitionBy(*partition_by).orderBy("_part"))
    offsets = counts.select(
        *partition_by, "_part", (running_count - col("_last")).alias("_shift")
    )
    numbered = join_with_nulls(
        indexed, broadcast_if_small(offsets), [*partition_by, "_part"]
    )
    return numbered.select(
        *sorted_df.columns, (col("_row") + col("_shift")).alias(output_column)
    )


def top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with their `pos`. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return (
        df.withColumn("pos", row_number)
        .filter(col("pos") <= k)
        .withColumn("pos", col("pos").cast("long"))
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, using an aggregation to tolerate key skew."""
    last_row = max_by(
        struct(*(name for name in df.columns if name not in keys)), struct(*order_by)
    )
    return (
        df.groupBy(*keys)
        .agg(last_row.alias("_last"))
        .select(*keys, "_last.*")
        .select(*df.columns)
    )


def top_n_with_other(
    classes: DataFrame, key: str, measure: str, n: int, other_label: str
) -> DataFrame:
    """Return the top `n` classes, always followed by an `other_label` row for the rest. Non-key columns are summed."""
    placeholder = classes.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("is_other")
    )
    flagged = (
        rank_classes(classes, ranking_sort_keys(measure, key))
        .withColumn("is_other", col("pos") > n)
        .drop("pos")
    )
    return _collapse_other(
        flagged.unionByName(placeholder, allowMissingColumns=True),
        key,
        measure,
        other_label,
    ).drop("n_classes")


def major_with_other(
    classes: DataFrame,
    key: str,
    measure: str,
    other_label: str,
    min_share: float = MAJOR_SHARE,
) -> DataFrame:
    """Return the major classes, then an `other_label` row if a non-null class is minor. Non-key columns are summed."""
    flagged = (
        flag_major(classes, measure, min_share)
        .withColumn("is_other", ~col("is_major"))
        .drop("is_major")
    )
    return (
        _collapse_other(flagged, key, measure, other_label)
        .filter(col("n_classes") > 0)
        .drop("n_classes")
    )


def _collapse_other(
    classes: DataFrame, key: str, measure: str, other_label: str
) -> DataFrame:
    """Sum the classes flagged `is_other` into a single row, ranked last in `pos`."""
    sums = [
        sum_or_zero(name).alias(name) for name in classes.drop(key, "is_other").columns
    ]
    totals = classes.groupBy(
        when(col("is_other"), other_label).otherwise(col(key)).alias(key), "is_other"
    )
    totals = totals.agg(*sums, count(key).alias("n_classes"))
    return rank_classes(
        totals, [asc("is_other"), *ranking_sort_keys(measure, key)]
    ).select("pos", *totals.columns)
