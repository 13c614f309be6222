"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020), using only Spark built-ins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from arpent.scratch import materialize_to_parquet


def find_connected_components(links: DataFrame) -> DataFrame:
    """Given links (`a`, `b`), label each `node` linked to another with its `component`, a representative member.

    At each level, every node is relabelled to its neighbour with the lowest hash. This merges a constant fraction of
    the nodes, so the number of levels is logarithmic regardless of path length. On odd levels the node itself is also a
    candidate; even levels contract all leaves of a star at once. No step collects a node's neighbours in one task.
    """
    levels = []
    links = materialize_to_parquet(_deduplicate_links(links))
    while not links.isEmpty():
        adjacency = links.union(links.select("b", "a"))
        node_rank, neighbour_rank = (_node_rank(side, len(levels)) for side in "ab")
        label = F.min(
            least(node_rank, neighbour_rank) if len(levels) % 2 else neighbour_rank
        )["node"]
        levels.append(
            materialize_to_parquet(
                adjacency.groupBy(col("a").alias("node")).agg(label.alias("component"))
            )
        )
        for side in "ab":
            links = (
                links.join(levels[-1].toDF(side, "renamed"), side)
                .drop(side)
                .withColumnRenamed("renamed", side)
            )
        links = materialize_to_parquet(_deduplicate_links(links))

    labels = levels.pop() if levels else links.toDF("node", "component")
    for level in reversed(levels):
        relabelled = level.join(labels.toDF("component", "final"), "component", "left")
        labels = materialize_to_parquet(
            relabelled.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _node_rank(node_col: str, level: int) -> Column:
    return struct(
        xxhash64(lit(level), node_col).alias("rank"), col(node_col).alias("node")
    )


def _deduplicate_links(links: DataFrame) -> DataFrame:
    return (
        links.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
