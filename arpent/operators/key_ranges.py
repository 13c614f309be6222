"""Range predicates for looking up a few keys in a large Parquet table sorted by key.

A join scans the whole table. A key range filter is pushed down to the reader, which uses min/max statistics to skip
files, row groups and pages.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright
from pyspark.sql.types import IntegralType

# Write options for such tables. Pages are kept small because each key lookup reads a whole page.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
MAX_RANGES = 64
N_BUCKETS = 4096


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every non-null `key` in `df`, with few false positives.

    Integer keys are split into ranges at their widest gaps, so a run of new ids mixed with a few old ones stays
    selective. Other key types get a single range. `df` may be scanned three times, so it should be cheap to read.
    """
    column = col(key)
    keys = df.select(key).filter(column.isNotNull())
    if not isinstance(keys.schema[key].dataType, IntegralType):
        return column.between(*keys.agg(F.min(key), F.max(key)).first())

    intervals = [(value, value) for (value,) in keys.distinct().take(N_BUCKETS + 1)]
    if len(intervals) > N_BUCKETS:
        low, high = keys.agg(F.min(key), F.max(key)).first()
        bucket = shiftright(key, ((high - low) // N_BUCKETS).bit_length())
        intervals = [
            row[1:]
            for row in keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        ]
    intervals.sort()
    indices_by_gap = sorted(
        range(1, len(intervals)), key=lambda i: intervals[i - 1][1] - intervals[i][0]
    )
    splits = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(intervals)})
    predicates = [
        f"`{key}` >= {intervals[a][0]} AND `{key}` <= {intervals[b - 1][1]}"
        for a, b in pairwise(splits)
    ]
    return expr(" OR ".join(predicates) or "false")
