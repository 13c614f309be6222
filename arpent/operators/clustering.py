"""Deterministic k-means, independent of partitioning and row order.

MLlib samples its initial centres per partition and tries a single initialization, so its clusters vary with the data
layout and are occasionally poor. Here candidates are sampled from all rows by hash, as in k-means|| (Bahmani et al.
2012). Multiple initializations are built from those and scored on all rows, and the best is refined on all rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    desc,
    element_at,
    lit,
    pmod,
    posexplode,
    rint,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from arpent.kernels.arrays import to_list_array
from arpent.scratch import checkpoint


def k_means(
    df: DataFrame,
    vector_column: str,
    k: int,
    n_rounds: int = 5,
    oversampling: int = 8,
    n_init: int = 32,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add a `cluster_id` from 1 to `k` and the `distance` to that cluster's mean.

    Each of the `n_rounds` sampling rounds adds `oversampling * k` candidates. Refinement converges once the fraction of
    rows that would be reassigned is at most `tolerance`. No cluster is empty; there are fewer than `k` only if there
    are fewer distinct vectors.
    """
    rounded_df = checkpoint(
        df.withColumn(
            "_point", transform(vector_column, lambda x: rint(x * 1e12) / 1e12)
        )
    )
    points = checkpoint(rounded_df.groupBy("_point").agg(count("*").alias("weight")))
    if not len(candidates := _sample_candidates(points, n_rounds, oversampling * k)):
        return df.withColumns({"cluster_id": lit(1), "distance": lit(0.0)})

    candidate_means, weights, _ = _compute_cluster_means(points, candidates, candidates)
    inits = [
        _run_local_k_means(candidate_means, weights, k, np.random.default_rng(seed))
        for seed in range(n_init)
    ]
    centres, means = _refine_centres(
        points, _select_best_init(points, inits), tolerance
    )
    assigned_df = rounded_df.withColumn("cluster_id", _nearest_centre(centres) + 1)
    cluster_mean = element_at(array(*map(lit, means)), col("cluster_id"))
    squared_diffs = zip_with(
        vector_column, cluster_mean, lambda a, b: (a - b) * (a - b)
    )
    return assigned_df.withColumn(
        "distance", sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    ).drop("_point")


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.array([((points - centre) ** 2).sum(axis=1) for centre in centres])


def _apply_point_udf(
    func: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    return arrow_udf(
        lambda batch: func(np.asarray(batch.flatten()).reshape(len(batch), -1)),
        return_type,
    )("_point")


def _nearest_centre(centres: np.ndarray) -> Column:
    return _apply_point_udf(
        lambda points: pa.array(
            _squared_distances(points, centres).argmin(axis=0), pa.int32()
        ),
        "int",
    )


def _weighted_cost(centres: np.ndarray) -> Column:
    min_sq_dist = _apply_point_udf(
        lambda points: pa.array(_squared_distances(points, centres).min(axis=0)),
        "double",
    )
    return col("weight") * min_sq_dist


def _get_top_points(points: DataFrame, priority: Column, n: int) -> list[list[float]]:
    top_rows = (
        points.select(priority.alias("priority"), "_point")
        .orderBy(desc("priority"), "_point")
        .take(n)
    )
    return [point for value, point in top_rows if value > 0]


def _sample_candidates(
    points: DataFrame, n_rounds: int, n_per_round: int
) -> np.ndarray:
    """Draw priority samples (Duffield, Lund and Thorup 2007), weighted by the cost under the earlier candidates."""
    candidates = []
    for round_no in range(n_rounds):
        uniform = (pmod(xxhash64(lit(round_no), "_point"), 2**52) + 1) / 2**52
        sample = _get_top_points(
            points,
            (_weighted_cost(np.array(candidates)) if candidates else col("weight"))
            / uniform,
            n_per_round,
        )
        candidates += sample
        if len(sample) < n_per_round:
            break
    return np.array(candidates)


def _compute_cluster_means(
    points: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the cluster means and sizes for `centres`, and the fraction of rows reassigned since `prev_centres`."""
    weight = col("weight")
    reassigned = F.sum(when(col("cluster") != col("earlier"), weight).otherwise(0))
    mean = array(
        *(
            F.sum(col("_point")[axis] * weight) / F.sum(weight)
            for axis in range(centres.shape[1])
        )
    )
    clusters = points.withColumns(
        {"cluster": _nearest_centre(centres), "earlier": _nearest_centre(prev_centres)}
    ).groupBy("cluster")
    _, means, sizes, n_reassigned = zip(
        *sorted(clusters.agg(mean, F.sum(weight), reassigned).collect())
    )
    return np.round(means, 13), np.array(sizes), sum(n_reassigned) / sum(sizes)


def _run_local_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed with k-means++ (Arthur and Vassilvitskii 2007), then run Lloyd's iterations while the cost decreases."""
    centres, sampling_weights = [], weights
    while len(centres) < k and sampling_weights.any():
        centres.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centres).min(axis=0)

    cost, labels = sampling_weights.sum(), _squared_distances(points, centres).argmin(
        axis=0
    )
    while True:
        means = [
            np.average(points[labels == i], axis=0, weights=weights[labels == i])
            for i in range(len(centres))
        ]
        distances = _squared_distances(points, means)
        prev_cost, cost, labels = (
            cost,
            weights @ distances.min(axis=0),
            distances.argmin(axis=0),
        )
        if cost >= prev_cost or len(np.unique(labels)) < len(centres):
            return np.array(sorted(map(list, centres)))
        centres = means


def _select_best_init(points: DataFrame, inits: list[np.ndarray]) -> np.ndarray:
    def compute_costs(batch: np.ndarray) -> pa.Array:
        costs_by_init = np.column_stack(
            [_squared_distances(batch, centres).min(axis=0) for centres in inits]
        )
        return to_list_array(costs_by_init.ravel(), np.full(len(batch), len(inits)))

    costs = points.select(
        "weight",
        posexplode(_apply_point_udf(compute_costs, "array<double>")).alias(
            "start", "cost"
        ),
    )
    totals = costs.groupBy("start").agg(
        F.sum(col("weight") * col("cost")).cast("float").alias("cost")
    )
    return inits[totals.orderBy("cost", "start").first().start]


def _refine_centres(
    points: DataFrame, centres: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the converged centres and their cluster means. Empty clusters are reseeded at the highest-cost points."""
    means, *_ = _compute_cluster_means(points, centres, centres)
    while True:
        new_seeds = (
            _get_top_points(points, _weighted_cost(means), len(centres) - len(means))
            if len(means) < len(centres)
            else []
        )
        means = np.array([*means, *new_seeds])
        next_means, _, reassigned_fraction = _compute_cluster_means(
            points, means, centres
        )
        if reassigned_fraction <= tolerance and not new_seeds:
            return centres, means
        centres, means = means, next_means
