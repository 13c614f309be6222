"""Link 64-bit values within a Hamming radius using sharded BK-trees (Burkhard and Keller 1973).

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at distance d from a
node only needs to follow the edges from d - radius to d + radius.

Querying every tree with every value would be quadratic, so the bits are split into blocks. Values within the radius
match on all but `radius` blocks, and one tree is built per bucket of values that match on such a combination of blocks
(Manku, Jain and Das Sarma 2007). Sorted buckets are split into shards of bounded size, which are searched locally. A
bucket that spans shards, such as a skewed one, has a tree in each, and those are broadcast for a cross-shard search.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, posexplode, size, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent.kernels.arrays import components, concat_ranges
from arpent.operators.joins import broadcast_if_small
from arpent.scratch import materialize_to_parquet

N_BITS = 64
N_DISTANCES = N_BITS + 1
SHARD_SIZE = 8192
# Larger inputs use more blocks to keep the mean bucket size below this value.
BUCKET_SIZE = 512
VISITS_AT_ONCE = 1 << 16

# Per-shard output: links from `a` to `b`, and the trees of boundary buckets that may span other shards.
_SHARD_SCHEMA = "a long, b long, choice int, bucket long, values array<long>, edges array<long>, in_all long, in_any long"


class BKForest(NamedTuple):
    """BK-trees stored in level order, roots first. Each node has a value and an incoming edge.

    An edge is encoded as `parent * N_DISTANCES + distance`, or -1 for a root. Edges are sorted, so a range of distances
    from one parent maps to a contiguous range of nodes.
    """

    values: np.ndarray
    edges: np.ndarray

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search from each query's root, yielding bounded batches of (query, node) indices within the radius."""
        stack = [(np.arange(len(queries)), roots)]
        while stack:
            query, node = stack.pop()
            distance = hamming_distance(queries[query], self.values[node])
            yield query[distance <= radius], node[distance <= radius]

            first = np.searchsorted(
                self.edges, node * N_DISTANCES + np.maximum(distance - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                node * N_DISTANCES + np.minimum(distance + radius, N_BITS),
                "right",
            )
            query = np.repeat(query, end - first)
            node = concat_ranges(first, end - first)
            for start in range(0, len(node), VISITS_AT_ONCE):
                stack.append(
                    (
                        query[start : start + VISITS_AT_ONCE],
                        node[start : start + VISITS_AT_ONCE],
                    )
                )


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_forest(
    values: np.ndarray, tree_ids: np.ndarray
) -> tuple[BKForest, np.ndarray]:
    """Build a forest level by level, given each value's 0-based tree id. Also return each node's input row index."""
    rows = np.arange(len(values))
    keys = tree_ids
    node_rows = []
    edges = []
    n_nodes = 0
    while len(rows):
        unique_keys, first, node = np.unique(
            keys, return_index=True, return_inverse=True
        )
        node_rows.append(rows[first])
        edges.append(unique_keys if n_nodes else np.full(len(unique_keys), -1))
        keys = (n_nodes + node) * N_DISTANCES + hamming_distance(
            values[rows], values[rows[first]][node]
        )
        rows = np.delete(rows, first)
        keys = np.delete(keys, first)
        n_nodes = n_nodes + len(unique_keys)
    node_rows = np.concatenate(node_rows)
    return BKForest(values[node_rows], np.concatenate(edges)), node_rows


def find_hamming_links(
    values: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return links (`a`, `b`) with the same connected components as the set of all pairs within the radius.

    Each `value` must be unique. Every pair is found, but each task emits only a spanning forest of its pairs.
    """
    buckets = array(
        *(
            col("value").bitwiseAND(mask)
            for mask in bucket_masks(values.count(), radius)
        )
    )
    bucketed = values.select(posexplode(buckets).alias("choice", "bucket"), "value")
    schema = StructType.fromDDL(_SHARD_SCHEMA)
    search = partial(_search_within_shards, radius, shard_size, to_arrow_schema(schema))
    results = materialize_to_parquet(
        bucketed.orderBy("choice", "bucket", "value").mapInArrow(search, schema)
    )
    cross_shard_links = _search_across_shards(
        results.where("choice IS NOT NULL"), radius
    )
    return materialize_to_parquet(
        results.where("choice IS NULL")
        .select("a", "b")
        .union(cross_shard_links)
        .distinct()
    )


def bucket_masks(n_values: int, radius: int) -> list[int]:
    """Return signed bitmasks such that any two values within the radius are equal under at least one mask."""
    if not 0 <= radius < N_BITS:
        raise ValueError(f"The radius must be from 0 to {N_BITS - 1}")

    def estimate_cost(n_blocks: int) -> float:
        mean_bucket_size = n_values / 2 ** (N_BITS * (n_blocks - radius) / n_blocks)
        return math.comb(n_blocks, radius) * max(mean_bucket_size, BUCKET_SIZE)

    n_blocks = min(range(radius + 1, N_BITS + 1), key=estimate_cost)
    blocks = [
        (1 << high) - (1 << low)
        for low, high in pairwise(N_BITS * n // n_blocks for n in range(n_blocks + 1))
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _search_within_shards(
    radius: int, shard_size: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch[start : start + shard_size]
        for batch in batches
        for start in range(0, len(batch), shard_size)
    ):
        choice, bucket, values = map(np.asarray, shard.columns)
        tree_ids = np.append(
            0, np.cumsum((choice[1:] != choice[:-1]) | (bucket[1:] != bucket[:-1]))
        )
        forest, node_rows = build_forest(values, tree_ids)
        pairs = (
            (query, node_rows[node])
            for query, node in forest.search(values, tree_ids, radius)
        )
        links = _spanning_links(values, pairs)
        null_columns = [
            pa.nulls(len(links), dtype) for dtype in schema.types[links.num_columns :]
        ]
        yield pa.record_batch([*links.columns, *null_columns], schema)

        boundary_rows = [
            np.flatnonzero(tree_ids == tree_id) for tree_id in sorted({0, tree_ids[-1]})
        ]
        yield pa.RecordBatch.from_pylist(
            [
                _build_tree_row(choice[idx[0]], bucket[idx[0]], values[idx])
                for idx in boundary_rows
            ],
            schema,
        )


def _build_tree_row(choice: int, bucket: int, values: np.ndarray) -> dict:
    tree, _ = build_forest(values, np.zeros(len(values), np.int64))
    set_bits = {
        "in_all": np.bitwise_and.reduce(values),
        "in_any": np.bitwise_or.reduce(values),
    }
    return {"choice": choice, "bucket": bucket, **tree._asdict(), **set_bits}


def _search_across_shards(trees: DataFrame, radius: int) -> DataFrame:
    """Query each tree's values against the later trees in the same bucket.

    Sorting gives a shard's values a common prefix, so most trees are pruned by the bits that are set, or unset, in all
    their values. The remaining trees are broadcast if their total node count is small enough, and shuffled otherwise.
    """
    trees = trees.withColumn("name", struct("choice", col("values")[0].alias("root")))
    left, right = (
        trees.select("name", "choice", "bucket", "in_all", "in_any").alias(side)
        for side in "ab"
    )
    min_distance = expr("bit_count(a.in_all & ~b.in_any | b.in_all & ~a.in_any)")
    pairs = (
        left.join(right, ["choice", "bucket"])
        .where("a.name < b.name")
        .where(min_distance <= radius)
    )
    pairs = materialize_to_parquet(
        pairs.select(col("a.name").alias("visitor"), col("b.name").alias("name"))
    )

    target_trees = trees.join(pairs.select("name").distinct(), "name").select(
        "name", "values", "edges"
    )
    queries = trees.select(col("name").alias("visitor"), col("values").alias("queries"))
    # Each tree pair is only a few bytes but expensive to search, so AQE must not coalesce these partitions.
    n_partitions = min(
        pairs.count() + 1,
        int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    pairs = pairs.join(queries, "visitor").repartition(n_partitions, "name")
    pairs = pairs.join(broadcast_if_small(target_trees, n_items=size("values")), "name")
    return pairs.select("queries", "values", "edges").mapInArrow(
        partial(_query_trees, radius), "a long, b long"
    )


def _query_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in zip(*batch.columns)):
        queries, values, edges = (np.asarray(cell.values) for cell in row)
        pairs = BKForest(values, edges).search(
            queries, np.zeros(len(queries), np.int64), radius
        )
        yield _spanning_links(
            np.append(queries, values),
            ((query, len(queries) + node) for query, node in pairs),
        )


def _spanning_links(
    values: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Reduce row index pairs to a spanning forest that links each component's first value to its other values."""
    root = np.arange(len(values))
    for a, b in pairs:
        if (disconnected := root[a] != root[b]).any():
            root = components(
                root[a[disconnected]], root[b[disconnected]], len(values)
            )[root]
    non_root = root != np.arange(len(values))
    return pa.record_batch({"a": values[root[non_root]], "b": values[non_root]})
