"""Best-fit packing of documents into training sequences ("bins") that keeps related documents apart.

Bins are sorted by remaining capacity, and each has two bitmaps: the duplicate clusters it contains, and the sources
that have reached their per-bin limit. Pieces are processed in descending size. For each piece, the search starts at the
fullest bin that fits it and continues until it finds a bin whose bitmaps show no conflict.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit, pmod, xxhash64

from arpent.functions.columns import ColumnOrName, as_column
from arpent.llm.rows import count_words, repeat_rows
from arpent.scratch import materialize_to_parquet

BINS_PER_SHARD = 1 << 24
_PIECE_SCHEMA = "doc_id long, copy long, piece long, doc_start long, size long, source string, cluster long"


def pack_with_conflicts(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 2,
    size: ColumnOrName | None = None,
    cluster: ColumnOrName | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack documents into bins of `capacity`, each with at most one piece per cluster and `max_per_source` per source.

    `size` is an integer and defaults to the word count of `text`. `cluster` is a long, such as a near-duplicate group
    id; by default identical texts form a cluster. A document is split only if it exceeds the capacity.

    Returns one row per piece: `doc_id`, `copy` and `piece` (both 0-based), the piece's `doc_start` and `size`,
    `source`, `cluster`, `bin_id` and `bin_start`. Duplicate rows are packed as separate copies. A null source or
    cluster never conflicts, and a null id is packed like any other. A document whose size is null or 0 yields one row
    with a null bin. Other columns are ignored, and empty input gives empty output.

    Pieces are hash-partitioned into shards of about `shard_pieces`, which are packed independently; this spreads hot
    sources and clusters evenly. Size ties are broken by id, and the oldest of equally full bins is chosen, so the
    result does not depend on input order or partitioning.
    """
    if capacity < 1 or max_per_source < 1:
        raise ValueError("capacity and max_per_source must be positive")
    items = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        (xxhash64("text") if cluster is None else as_column(cluster))
        .cast("long")
        .alias("cluster"),
        greatest(count_words("text") if size is None else size, lit(0))
        .cast("long")
        .alias("whole"),
    )
    n_pieces = greatest(ceil(col("whole") / capacity), lit(1))
    item_counts = materialize_to_parquet(items.groupBy(*items.columns).count())
    n_shards = (
        item_counts.agg(F.sum(col("count") * n_pieces)).first()[0] or 0
    ) // shard_pieces + 1

    doc_start = col("piece") * capacity
    pieces = repeat_rows(
        repeat_rows(item_counts, "count", "copy"), n_pieces, "piece"
    ).select(
        "doc_id",
        "copy",
        "piece",
        doc_start.alias("doc_start"),
        least(col("whole") - doc_start, lit(capacity)).alias("size"),
        "source",
        "cluster",
        pmod(xxhash64(*items.columns, "copy", "piece"), lit(n_shards)).alias("shard"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("size", "descending"),
                *((name, "ascending") for name in shard.column_names),
            ]
        )
        piece_specs = zip(
            shard["size"].to_pylist(),
            _conflict_bitmasks(shard["source"]),
            _conflict_bitmasks(shard["cluster"]),
        )
        bin_index, bin_start = np.array(
            list(assign_bins(piece_specs, capacity, max_per_source))
        ).T
        bin_id = pa.array(
            shard["shard"].to_numpy() * BINS_PER_SHARD + bin_index, mask=bin_index < 0
        )
        packed = shard.drop_columns("shard").append_column("bin_id", bin_id)
        return packed.append_column(
            "bin_start", pa.array(bin_start, mask=bin_index < 0)
        )

    return pieces.groupBy("shard").applyInArrow(
        pack_shard, f"{_PIECE_SCHEMA}, bin_id long, bin_start long"
    )


def assign_bins(
    pieces: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield (bin index, start offset) for each (size, source bit, cluster bit). Pieces of size 0 get bin -1."""
    bins_by_free_space: list[tuple[int, int]] = []
    capped_sources = []
    clusters = []
    source_counts = Counter()
    for size, source_bit, cluster_bit in pieces:
        if not size:
            yield -1, 0
            continue
        for candidate in range(
            bisect_left(bins_by_free_space, (size, 0)), len(bins_by_free_space)
        ):
            free_space, bin_index = bins_by_free_space[candidate]
            if not (
                capped_sources[bin_index] & source_bit
                or clusters[bin_index] & cluster_bit
            ):
                del bins_by_free_space[candidate]
                break
        else:
            free_space, bin_index = capacity, len(clusters)
            capped_sources.append(0)
            clusters.append(0)

        clusters[bin_index] |= cluster_bit
        source_counts[bin_index, source_bit] += 1
        if source_counts[bin_index, source_bit] == max_per_source:
            capped_sources[bin_index] |= source_bit
        insort(bins_by_free_space, (free_space - size, bin_index))
        yield bin_index, capacity - free_space


def _conflict_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Assign a bit to each value that can conflict. Nulls and values that occur once get 0, to keep bitmaps short."""
    values = values.to_pylist()
    duplicates = [
        value
        for value, count in Counter(values).most_common()
        if count > 1 and value is not None
    ]
    bits = {value: 1 << position for position, value in enumerate(duplicates)}
    return [bits.get(value, 0) for value in values]
