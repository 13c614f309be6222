"""Area conversion, aggregation and share-of-total expressions."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, struct, try_divide, when

from arpent.functions.columns import ColumnOrName, as_column

SQUARE_METRES_PER_HECTARE = 10_000


def to_hectares(area: ColumnOrName, digits: int | None = None) -> Column:
    """Convert square metres to hectares. With `digits`, scale, round half up to an integer and scale back."""
    hectares = as_column(area) / SQUARE_METRES_PER_HECTARE
    return hectares if digits is None else F.round(hectares * 10**digits) / 10**digits


def sum_or_zero(measure: ColumnOrName) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return coalesce(F.sum(measure), lit(0))


def share_of_total(
    measure: ColumnOrName, *partition_cols: ColumnOrName, scale: float = 1
) -> Column:
    """Return each row's share of its partition total, or null if the total is 0.

    This uses a window, so apply it to data already aggregated by class.
    """
    return try_divide(
        as_column(measure) * scale,
        F.sum(measure).over(Window.partitionBy(*partition_cols)),
    )


def share_of_total_or_zero(measure: ColumnOrName) -> Column:
    """Like `share_of_total`, but return 0 if the measure is null or the total is not positive."""
    total = F.sum(measure).over(Window.partitionBy())
    return coalesce(when(total > 0, as_column(measure) / total), lit(0.0))


def dominant_class(label: ColumnOrName, measure: ColumnOrName) -> Column:
    """Return the label with the largest measure in a group. Ties are broken by ascending label; nulls rank last."""
    label = as_column(label)
    measure = as_column(measure)
    return min_by(label, struct(measure.isNull(), -measure, label.isNull(), label))
