"""Aggregations by class and by zone.

Totals contain a row count `n` and an `area` in m², which is null if all input areas are null. Reports pre-aggregate a
layer to these totals before joining, ranking and computing ratios, so large classes or zones do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    radians,
    struct,
    try_divide,
)

from arpent.functions.columns import ColumnOrName
from arpent.functions.measures import dominant_class, sum_or_zero
from arpent.functions.outlines import measure_geometry
from arpent.functions.positions import BBOX_FIELDS
from arpent.scratch import checkpoint


def count_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's position `pos`, total row count `n_rows` and non-null count `n_filled` in a single scan."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            lit(pos).alias("pos"),
            count(_quote_identifier(name)).alias("n_filled"),
        )
        for pos, name in enumerate(columns, 1)
    ]
    totals = df.agg(count("*").alias("n_rows"), array(*counts).alias("columns"))
    return totals.select("n_rows", inline("columns")).select(
        "column_name", "pos", "n_rows", "n_filled"
    )


def count_by(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return the row count `n` per key, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def area_by(df: DataFrame, keys: Sequence[ColumnOrName], *more: Column) -> DataFrame:
    """Count rows and sum the stored `area` per key, along with any additional aggregates."""
    return df.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("area").alias("area"), *more
    )


def geometry_area_by(
    df: DataFrame, keys: Sequence[ColumnOrName], geom: str = "geom"
) -> DataFrame:
    """Count rows and sum the area computed from the geometries per key."""
    return area_by(df.withColumn("area", measure_geometry(geom).area), keys)


def roll_up(
    totals: DataFrame, parents: Sequence[ColumnOrName], *more: Column
) -> DataFrame:
    """Roll up totals to the parent keys, along with any additional aggregates."""
    return totals.groupBy(*parents).agg(
        F.sum("n").alias("n"), F.sum("area").alias("area"), *more
    )


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).filter(isnotnull(column)).distinct()


def extent_by(
    df: DataFrame, keys: Sequence[ColumnOrName], bbox_col: str, *more: Column
) -> DataFrame:
    """Compute the overall bounding box per key, along with any additional aggregates."""
    bounds = [
        agg_fn(col(bbox_col)[field]).alias(field)
        for field, agg_fn in zip(BBOX_FIELDS, (F.min, F.min, F.max, F.max))
    ]
    return df.groupBy(*keys).agg(*bounds, *more)


def add_dominant_group(
    totals: DataFrame, zone_cols: Sequence[str], group_col: str
) -> DataFrame:
    """Add `dominant`, the class group with the largest area in each zone, to totals by zone and class.

    Uses a window function instead of a join to avoid scanning the layer twice.
    """
    group_area = F.sum("area").over(Window.partitionBy(*zone_cols, group_col))
    dominant_group = dominant_class(group_col, "_group_area").over(
        Window.partitionBy(*zone_cols)
    )
    by_zone = totals.repartition(*zone_cols).withColumn("_group_area", group_area)
    return by_zone.select(*totals.columns, dominant_group.alias("dominant"))


def count_distinct_classes(code_col: str) -> Column:
    """Return an aggregate expression that counts distinct non-null class codes."""
    return count_distinct(code_col)


def envelope_sums(bbox_col: str = "bbox") -> list[Column]:
    """Return partial aggregates (bounding box sums and counts) for computing `zone_centre` at any coarser level."""
    sums = [F.sum(col(bbox_col)[field]).alias(f"sum_{field}") for field in BBOX_FIELDS]
    return sums + [
        count(col(bbox_col)[field]).alias(f"count_{field}") for field in BBOX_FIELDS
    ]


def rollup_envelope_sums() -> list[Column]:
    """Return aggregate expressions that roll up `envelope_sums` to a coarser level."""
    return [
        F.sum(name).alias(name)
        for field in BBOX_FIELDS
        for name in (f"sum_{field}", f"count_{field}")
    ]


def zone_centre() -> list[Column]:
    """Return aggregates over `envelope_sums` for `x` and `y`, the midpoint of the unweighted mean envelope."""
    xmin, ymin, xmax, ymax = (
        try_divide(F.sum(f"sum_{field}"), F.sum(f"count_{field}"))
        for field in BBOX_FIELDS
    )
    return [((xmin + xmax) / 2).alias("x"), ((ymin + ymax) / 2).alias("y")]


def layer_totals(
    class_stats: DataFrame, zone_stats: DataFrame, count_col: str
) -> DataFrame:
    """Summarize a layer's class and zone statistics in one row. `count_col` is the row count in `class_stats`."""
    totals = class_stats.agg(
        sum_or_zero(count_col).alias("n_rows"),
        sum_or_zero("surface_ha").alias("surface_ha"),
        count("*").alias("n_classes"),
    )
    return totals.select(
        "n_rows",
        "surface_ha",
        zone_stats.agg(count("*")).scalar().alias("n_zones"),
        "n_classes",
    )


def add_overview_coordinates(zones: DataFrame) -> DataFrame:
    """Add the mean `lon` and `lat` of all zones, and `x`, the longitude scaled to preserve aspect ratio in plots."""
    zones = checkpoint(zones)
    centre = zones.agg(
        struct(avg("lon").alias("centre_lon"), avg("lat").alias("centre_lat"))
    ).scalar()
    x = col("lon") * cos(radians("_centre.centre_lat"))
    return zones.withColumn("_centre", centre).select(
        *zones.columns, x.alias("x"), "_centre.*"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
