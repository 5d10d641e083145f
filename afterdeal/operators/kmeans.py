"""Deterministic k-means whose result does not depend on how the data is partitioned.

Initialization starts with one cluster and repeatedly splits the one with the largest sum of
squared errors (SSE) along its highest-variance dimension until there are k (Su and Dy, 2007).
Standard Lloyd iterations follow. Each iteration is one aggregation over all points.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from afterdeal.functions.arrays import array_literal, array_sum

# Variances below this threshold are treated as floating-point noise.
_VARIANCE_EPSILON = 1e-24


def cluster_points(
    points_df: DataFrame, dimensions: int, k: int, tolerance: float = 0.002
) -> DataFrame:
    """Add ``cluster``, its mean ``centre`` and the ``distance`` to it, to materialized points.

    ``point`` is an array of doubles. No cluster is empty, and at most a ``tolerance`` fraction
    of the points are closer to another cluster's centre than to their own.
    """
    # During refinement, ``centres`` are the means of the clusters assigned by ``prev_centres``.
    prev_centres = centres = np.zeros((1, dimensions))
    is_refining, seen_states = False, set()
    while True:
        # Each step reduces the SSE, so a state can only repeat because of rounding error.
        if (
            state := (centres.tobytes(), prev_centres.tobytes(), is_refining)
        ) in seen_states:
            raise ArithmeticError("K-means goes round in a circle and cannot settle.")
        seen_states.add(state)
        clusters = _summarize_clusters(points_df, centres, prev_centres)
        if not clusters:
            break
        n_reassigned, n_points = (
            sum(cluster[name] for cluster in clusters) for name in ("moved", "size")
        )
        if is_refining and n_reassigned <= tolerance * n_points:
            break
        prev_centres = centres[[cluster["cluster"] for cluster in clusters]]
        centres = _update_centres(clusters, k)
        is_refining = len(centres) == len(prev_centres)
    return (
        _assign_clusters(points_df, cluster=prev_centres)
        .withColumn("centre", array_literal(centres)[F.col("cluster")])
        .withColumn("distance", F.sqrt(_squared_distance(F.col("centre"))))
    )


def _squared_distance(centre: Column) -> Column:
    return array_sum(F.zip_with("point", centre, lambda a, b: (a - b) * (a - b)))


def _assign_clusters(points_df: DataFrame, **centre_sets: np.ndarray) -> DataFrame:
    """Add one column per set of centres, holding the index of each point's nearest centre."""

    def build_sort_key(centre: Column, index: Column) -> Column:
        return F.struct(_squared_distance(centre), index.alias("index"))

    def find_nearest(centres: np.ndarray) -> Column:
        return F.array_min(F.transform(array_literal(centres), build_sort_key))["index"]

    return points_df.withColumns(
        {name: find_nearest(centres) for name, centres in centre_sets.items()}
    )


def _summarize_clusters(
    points_df: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> list[Row]:
    def aggregate_per_dimension(agg_func: str) -> Column:
        axes = range(centres.shape[1])
        return F.expr(f"array({', '.join(f'{agg_func}(point[{i}])' for i in axes)})")

    assigned_df = _assign_clusters(
        points_df.select("point"), cluster=centres, earlier=prev_centres
    )
    stats_df = assigned_df.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("cluster") != F.col("earlier")).alias("moved"),
        aggregate_per_dimension("avg").alias("mean"),
        aggregate_per_dimension("var_pop").alias("variance"),
    )
    return sorted(stats_df.collect())


def _update_centres(clusters: list[Row], k: int) -> np.ndarray:
    """Return the cluster means, splitting the highest-SSE cluster if there are fewer than ``k``."""
    means, variances, sizes = (
        np.array([cluster[name] for cluster in clusters])
        for name in ("mean", "variance", "size")
    )
    variances[variances < _VARIANCE_EPSILON] = 0
    if len(clusters) == k or not variances.any():
        return means
    split_idx = np.argmax(sizes * variances.sum(axis=1))
    axis = variances[split_idx].argmax()
    offset = np.eye(means.shape[1])[axis] * np.sqrt(variances[split_idx, axis]) / 2
    split_centres = [means[split_idx] - offset, means[split_idx] + offset]
    return np.vstack([np.delete(means, split_idx, axis=0), split_centres])
