"""Connected components and multi-source shortest paths on graphs of any size and diameter.

Adjacent polygons form long chains, where one shuffle per hop would take hundreds of iterations. Both operators
therefore solve bounded blocks of edges locally within a task, and shuffle only to propagate results between blocks.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from arpent.kernels.arrays import components, offsets, concat_ranges
from arpent.operators.key_ranges import key_range_filter
from arpent.scratch import checkpoint, materialize_to_parquet

# Limits on what a task holds in memory: Arrow batches for connected components, and edges for shortest paths.
BATCHES_PER_BLOCK = 100
LINKS_PER_BLOCK = 200_000


def connected_components(links: DataFrame, seed: int = 0) -> DataFrame:
    """Return the `component` of each `node` in an integer edge list (`a`, `b`), identified by one of its members.

    Each block of edges is contracted to its local components. Nodes shared between blocks connect those components,
    and the smaller graph is solved recursively. Random priorities shrink it by a constant factor even with poor
    block locality (Bögeholz, Brand and Todor 2020), so the recursion depth is logarithmic.
    """
    priorities = [
        xxhash64(lit(seed), endpoint).alias(f"priority_{endpoint}") for endpoint in "ab"
    ]
    blocks = links.repartitionByRange("a", "b").select("a", "b", *priorities)
    local_roots = checkpoint(
        blocks.mapInArrow(_contract_blocks, "node long, root long, priority long")
    )
    best_root = min_by("root", "priority").alias("component")
    nodes = local_roots.groupBy("node").agg(
        best_root, (F.min("root") < F.max("root")).alias("is_torn")
    )
    parents = nodes.drop("is_torn")
    if nodes.filter("is_torn").isEmpty():
        return parents

    cross_edges = (
        local_roots.join(parents.toDF("node", "a"), "node")
        .select("a", "root")
        .distinct()
    )
    cross_edges = (
        cross_edges.join(parents.toDF("root", "b"), "root")
        .select("a", "b")
        .filter("a != b")
        .distinct()
    )
    # A checkpoint would propagate the joins' size estimate, whose digit count would triple at every recursion level.
    merged = connected_components(materialize_to_parquet(cross_edges), seed + 1).toDF(
        "component", "merged"
    )
    return parents.join(merged, "component", "left").select(
        "node", coalesce("merged", "component").alias("component")
    )


def nearest_source(
    links: DataFrame, sources: DataFrame, locality_keys: Sequence[Column | str]
) -> DataFrame:
    """Return the `distance` and `label` of the nearest source for each reachable `node`, breaking ties by label.

    `links` are undirected edges between integer ids `a` and `b`, with a positive integer `length`. Sources have a
    `node`, an initial `distance` and a `label`. Sorting by `locality_keys` should co-locate adjacent edges; it only
    affects performance. Each iteration reads and searches only the blocks that received a shorter path from another
    block. Between iterations, only boundary nodes (those shared by several blocks) are compared.
    """
    block = call_function(
        "div", monotonically_increasing_id(), lit(LINKS_PER_BLOCK)
    ).alias("block")
    links = materialize_to_parquet(
        links.orderBy(*locality_keys, "a", "b").select(block, "a", "b", "length")
    )
    endpoints = links.select(
        explode(array("a", "b")).alias("node"), col("block").alias("target")
    )
    node_blocks = checkpoint(endpoints.distinct())
    boundary_nodes = materialize_to_parquet(
        node_blocks.join(
            node_blocks.groupBy("node").count().filter("count > 1"), "node", "left_semi"
        )
    )

    results = [checkpoint(_best_candidate_per_node(sources))]
    boundary_best = results[0].limit(0)
    candidates = checkpoint(results[0].join(node_blocks, "node"))
    while not candidates.isEmpty():
        active_blocks = candidates.select(col("target").alias("block")).distinct()
        active_links = links.filter(key_range_filter(active_blocks, "block")).join(
            active_blocks, "block", "left_semi"
        )
        cogrouped = active_links.groupBy("block").cogroup(candidates.groupBy("target"))
        reached = cogrouped.applyInArrow(
            _relax_block, "node long, distance long, label string, via long"
        )
        results.append(materialize_to_parquet(reached))

        propagated = (
            results[-1]
            .join(boundary_nodes, "node")
            .filter("target != via")
            .select(*candidates.columns)
        )
        previous_best = boundary_best.select(
            "node", struct("distance", "label").alias("known")
        )
        is_improved = isnull("known") | (struct("distance", "label") < col("known"))
        candidates = materialize_to_parquet(
            propagated.join(previous_best, "node", "left")
            .filter(is_improved)
            .drop("known")
        )
        boundary_best = materialize_to_parquet(
            _best_candidate_per_node(
                boundary_best.unionByName(candidates.drop("target"))
            )
        )
    return _best_candidate_per_node(
        reduce(DataFrame.unionByName, (df.drop("via") for df in results))
    )


def _contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node of its connected component within each block."""
    while block := list(islice(batches, BATCHES_PER_BLOCK)):
        a, b, priority_a, priority_b = map(
            np.asarray, pa.Table.from_batches(block).columns
        )
        nodes, first_index, inverse = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        priority = np.append(priority_a, priority_b)[first_index]
        order = np.argsort(priority, kind="stable")
        root = order[components(*np.split(np.argsort(order)[inverse], 2), len(nodes))]
        yield pa.record_batch(
            {"node": nodes[order], "root": nodes[root], "priority": priority[root]}
        )


def _best_candidate_per_node(offers: DataFrame) -> DataFrame:
    return (
        offers.groupBy("node")
        .agg(F.min(struct("distance", "label")).alias("best"))
        .select("node", "best.*")
    )


def _relax_block(links: pa.Table, offers: pa.Table) -> pa.Table:
    """Relax a block's edges from the candidate paths in `offers`, packing distance and label rank into one integer."""
    a, b, length, start_nodes = (
        np.asarray(column)
        for column in (links["a"], links["b"], links["length"], offers["node"])
    )
    nodes, src = np.unique(np.append(a, b), return_inverse=True)
    labels = pc.unique(offers["label"]).sort()
    src_order = np.argsort(src)
    degree = np.bincount(src)
    dst = np.roll(src, len(a))[src_order]
    cost = np.tile(length.astype(np.int64), 2)[src_order] * len(labels)

    unreached = np.iinfo(np.int64).max
    edge_offsets = offsets(degree)
    frontier = np.searchsorted(nodes, start_nodes)
    best = np.full(len(nodes), unreached)
    rank = np.asarray(pc.index_in(offers["label"], labels))
    np.minimum.at(
        best, frontier, np.asarray(offers["distance"], np.int64) * len(labels) + rank
    )
    while len(frontier):
        out_edges = concat_ranges(edge_offsets[frontier], degree[frontier])
        tentative = np.repeat(best[frontier], degree[frontier]) + cost[out_edges]
        frontier = np.unique(dst[out_edges][tentative < best[dst[out_edges]]])
        np.minimum.at(best, dst[out_edges], tentative)

    distance, rank = np.divmod(best[best < unreached], len(labels))
    via = pa.repeat(offers["target"][0], len(rank))
    return pa.table(
        {
            "node": nodes[best < unreached],
            "distance": distance,
            "label": labels.take(rank),
            "via": via,
        }
    )
