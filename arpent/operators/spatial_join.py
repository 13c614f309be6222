"""Spatial join on intersecting bounding boxes, implemented as an equi-join on grid cells.

Each row is replicated to every cell its box touches. To avoid duplicates, a pair is emitted only by the cell containing
the lower left corner of the boxes' intersection. Skewed cells are subdivided as long as that separates their boxes.
Cells that remain skewed, e.g. from duplicate geometries, are salted. No cell is ever truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from arpent.operators.joins import broadcast_if_small

# Powers of two, so that a point's cell at one level always nests inside its cell at the parent level.
CELL_SIDE = 512.0
SUBDIVISION_FACTOR = 4

MAX_ROWS_PER_CELL = 2_000

_CELL_KEYS = ["cell_side", "cell_x", "cell_y"]


def box_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join rows whose bounding boxes (`xmin`, `ymin`, `xmax`, `ymax`) overlap or touch, as columns `a.*` and `b.*`.

    Detecting skewed cells rescans the boxes, so both inputs should be cheap to re-read.
    """
    a, b = (_explode_to_cells(side) for side in (a, b))
    join_keys = _CELL_KEYS
    while not (skewed := _find_skewed_cells(a, b)).isEmpty():
        skewed = broadcast_if_small(skewed)
        if skewed.filter("divisible").isEmpty():
            a, b, join_keys = (
                _salt_skewed_cells(a, skewed, "a", "b"),
                _salt_skewed_cells(b, skewed, "b", "a"),
                [*_CELL_KEYS, "salt_a", "salt_b"],
            )
            break
        a, b = _subdivide_cells(a, skewed), _subdivide_cells(b, skewed)

    conditions = [col(f"a.{key}") == col(f"b.{key}") for key in join_keys]
    for axis in "xy":
        low = greatest(f"a.{axis}min", f"b.{axis}min")
        high = least(f"a.{axis}max", f"b.{axis}max")
        conditions += [
            low <= high,
            floor(low / col("a.cell_side")) == col(f"a.cell_{axis}"),
        ]
    # Force a sort-merge join: the planner's size estimates ignore per-cell replication, so broadcasting is unsafe.
    return a.alias("a").join(b.alias("b").hint("merge"), conditions)


def _cell_index(coordinate: str) -> Column:
    return floor(col(coordinate) / col("cell_side"))


def _explode_to_cells(boxes: DataFrame) -> DataFrame:
    boxes = boxes.withColumn("cell_side", lit(CELL_SIDE))
    for axis in "xy":
        boxes = boxes.withColumn(
            f"cell_{axis}",
            explode(sequence(_cell_index(f"{axis}min"), _cell_index(f"{axis}max"))),
        )
    return boxes


def _find_skewed_cells(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return cells over the row limit, with each side's salt bucket count (`lots_*`) and whether subdividing helps."""
    width = greatest(col("xmax") - col("xmin"), col("ymax") - col("ymin"))
    widths_a = a.select(*_CELL_KEYS, width.alias("a"))
    widths_b = b.select(*_CELL_KEYS, width.alias("b"))
    widths = widths_a.unionByName(widths_b, allowMissingColumns=True)
    cells = widths.groupBy(*_CELL_KEYS).agg(
        *(ceil(count(side) / MAX_ROWS_PER_CELL).alias(f"lots_{side}") for side in "ab"),
        (
            col("cell_side") / SUBDIVISION_FACTOR
            >= greatest(avg("a"), avg("b"), lit(1.0))
        ).alias("divisible"),
    )
    return cells.filter(greatest("lots_a", "lots_b") > 1)


def _subdivide_cells(boxes: DataFrame, skewed: DataFrame) -> DataFrame:
    """Reassign the rows of divisible cells to the child cells their boxes touch."""
    factor = when(col("divisible"), SUBDIVISION_FACTOR).otherwise(1)
    subdivided = boxes.join(skewed, _CELL_KEYS, "left").withColumn(
        "cell_side", col("cell_side") / factor
    )
    for axis in "xy":
        first_child = col(f"cell_{axis}") * factor
        low = greatest(_cell_index(f"{axis}min"), first_child)
        high = least(_cell_index(f"{axis}max"), first_child + factor - 1)
        subdivided = subdivided.withColumn(f"cell_{axis}", explode(sequence(low, high)))
    return subdivided.select(*boxes.columns)


def _salt_skewed_cells(
    boxes: DataFrame, skewed: DataFrame, this_side: str, other: str
) -> DataFrame:
    """Hash each row of a skewed cell into a salt bucket, and replicate it across all buckets of the other side."""
    n_salts, n_other_salts = (
        greatest(f"lots_{side}", lit(1)) for side in (this_side, other)
    )
    return boxes.join(skewed, _CELL_KEYS, "left").select(
        *boxes.columns,
        pmod(xxhash64(*boxes.columns), n_salts).alias(f"salt_{this_side}"),
        explode(sequence(lit(0), n_other_salts - 1)).alias(f"salt_{other}"),
    )
