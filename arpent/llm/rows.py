"""Shared helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from arpent.functions.columns import ColumnOrName, as_column, prevent_inlining
from arpent.operators.joins import broadcast_if_small

# In Java regexes, whitespace is the ASCII space and code points 9 to 13.
WORD_PATTERN = r"\S+"
REPEATS_PER_STEP = 4096


def words(text: ColumnOrName) -> Column:
    """Split a text into words on ASCII whitespace. Null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def count_words(text: ColumnOrName) -> Column:
    """Count the words in a text."""
    return size(words(text)).cast("long")


def uniform(*cols: ColumnOrName) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across reruns and task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2.0**53


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def document_key() -> Column:
    """Return a null-safe join key that distinguishes documents even when their ids are duplicated or null."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, prevent_inlining(struct_expr))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def repeat_rows(df: DataFrame, times: ColumnOrName, index_col: str) -> DataFrame:
    """Repeat each row `times` times, numbered from 0 in `index_col`. Explodes in chunks to avoid one large array."""
    times = as_column(times).cast("long")
    chunks = df.filter(times > 0).withColumn(
        index_col, explode(sequence(lit(0), times - 1, lit(REPEATS_PER_STEP)))
    )
    return chunks.withColumn(
        index_col,
        explode(
            sequence(index_col, least(col(index_col) + REPEATS_PER_STEP, times) - 1)
        ),
    )


def sample_training_rows(
    df: DataFrame, max_rows: int, by: str | None = None
) -> DataFrame:
    """Sample at most `max_rows` distinct rows from a narrow DataFrame, selected and ordered by hash.

    With `by`, the sample is stratified equally across that column's values, and rows where it is null are excluded.
    """
    columns = df.columns
    if by is None:
        df = df.withColumn("_group_size", lit(df.count()))
        n_groups = 1
    else:
        group_sizes = broadcast_if_small(
            df.groupBy(by).agg(count("*").alias("_group_size"))
        )
        df = df.join(group_sizes, by)
        n_groups = max(group_sizes.count(), 1)
    # Estimate each row's rank within its group. Oversample by 2x to allow for rows lost to deduplication.
    rank = uniform(*columns) * col("_group_size")
    candidates = (
        df.select(*columns, rank.alias("_place"))
        .filter(col("_place") <= 2 * max_rows / n_groups)
        .distinct()
    )
    return candidates.orderBy("_place", *columns).limit(max_rows).drop("_place")
