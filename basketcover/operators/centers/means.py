"""Centroid-based clustering: a k-means baseline and a trimmed variant that excludes outliers.

MLlib's k-means does not support custom initial centers, outlier trimming or multiple restarts.
Both variants here share one Lloyd iteration: assign the points, then average them per center.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcover.errors import require_at_least, require_positive
from basketcover.functions.matrices import (
    as_list_array,
    as_matrix,
    find_nearest_centers,
    traverse_farthest_first,
)
from basketcover.functions.vectors import distance, map_axes
from basketcover.operators.batches import Columns, map_groups
from basketcover.operators.centers.assignment import assign_nearest_center
from basketcover.operators.centers.objective import farthest_points, label_points
from basketcover.operators.centers.summaries import reduce_summary, summarize
from basketcover.runtime import materialize

# Initialization restarts run on a summary with this many rows per centroid.
SUMMARY_PER_CENTROID = 20
STARTS = 20
STEPS_PER_START = 10


def _compute_cluster_means(
    assignments: DataFrame, centers: DataFrame, dimension: int
) -> DataFrame:
    """Compute each cluster's size, squared error and ``mean``; empty clusters keep their center."""
    cluster_stats = assignments.groupBy("center_id").agg(
        F.count("*").alias("n_points"),
        F.expr("sum(distance * distance) AS squared_error"),
        map_axes("avg(features[{axis}])", dimension).alias("mean"),
    )
    joined = (
        centers.select("center_id", "features")
        .join(cluster_stats, "center_id", "left")
        .fillna(0)
    )
    return materialize(joined.withColumn("mean", F.coalesce("mean", "features")))


def refit_trimmed(
    points: DataFrame, centers: DataFrame, z: int, passes: int, dimension: int
) -> DataFrame:
    """Run ``passes`` iterations of trimmed k-means, excluding the z farthest points in each."""
    require_at_least(1, passes=passes)
    for _ in range(passes):
        inliers = label_points(points, centers, z, keep=["features"]).filter(
            "NOT is_outlier"
        )
        clusters = _compute_cluster_means(inliers, centers, dimension)
        centers = clusters.selectExpr("center_id", "mean AS features", "n_points")
    return centers


def fit_means(
    points: DataFrame, k: int, dimension: int, tolerance: float = 0.002
) -> DataFrame:
    """Fit k-means and return the non-empty clusters with ``n_points`` and ``squared_error``.

    Iterates until the relative error reduction would fall below ``tolerance``. Each iteration
    either reduces the error by that fraction or reseeds an empty cluster, so the loop terminates.
    """
    require_positive(tolerance=tolerance)
    centers = seed_means(points, k)
    while True:
        clusters = _compute_cluster_means(
            assign_nearest_center(points, centers, keep=["features"]),
            centers,
            dimension,
        )
        error, improvement, empty_cluster_id = clusters.agg(
            F.sum("squared_error"),
            F.sum(F.col("n_points") * distance("mean", "features", dimension) ** 2),
            F.expr("min(center_id) FILTER (WHERE n_points = 0)"),
        ).first()
        if not error or (
            empty_cluster_id is None and not improvement > tolerance * error
        ):
            break
        centers = clusters.filter("n_points > 0").selectExpr(
            "center_id", "mean AS features"
        )
        if empty_cluster_id is not None:
            centers = _reseed_empty_cluster(
                points, centers, clusters.filter("n_points = 0"), empty_cluster_id
            )
    return clusters.filter("n_points > 0").drop("mean")


def _reseed_empty_cluster(
    points: DataFrame,
    active_centers: DataFrame,
    empty_clusters: DataFrame,
    center_id: int,
) -> DataFrame:
    """Return all centers, with ``center_id`` moved to the point farthest from any active center."""
    farthest = (
        assign_nearest_center(points, active_centers, keep=["features"])
        .orderBy(F.desc("distance"), "point_id")
        .first()
    )
    features = F.when(F.col("center_id") == center_id, F.lit(farthest.features))
    return active_centers.union(
        empty_clusters.select("center_id", features.otherwise(F.col("features")))
    )


def means_baseline(points: DataFrame, k: int, z: int, dimension: int) -> DataFrame:
    """Return the k-means centroids with their k-center ``objective`` for z outliers."""
    clusters = fit_means(points, k, dimension)
    farthest_inlier = farthest_points(points, clusters, z + 1).filter(F.col("rank") > z)
    return clusters.select(
        F.row_number().over(Window.orderBy("center_id")).alias("cluster_no"),
        F.col("features").alias("centroid"),
        "n_points",
        "squared_error",
        farthest_inlier.select("distance").scalar().alias("objective"),
    )


def seed_means(points: DataFrame, k: int) -> DataFrame:
    """Initialize centers from the best weighted k-means++ run on a summary (Ailon et al. 2009)."""
    require_at_least(1, k=k)
    summary = summarize(points, k * SUMMARY_PER_CENTROID, rule=by_squared_distance)
    columns = ["center_id bigint", "features array<double>"]
    return materialize(
        map_groups(summary, partial(_select_initial_centers, k), columns)
    )


def by_squared_distance(
    weights: np.ndarray, seed: int = 0
) -> Callable[[np.ndarray], int]:
    """Return a sampler that draws points in proportion to their weighted squared distance."""
    rng = np.random.default_rng(seed)

    def sample_index(distances: np.ndarray) -> int:
        scale = distances.max()
        cumulative_weights = np.cumsum(
            weights
            * ((distances / scale) ** 2 if scale < np.inf else distances == scale)
        )
        return int(
            np.searchsorted(
                cumulative_weights, rng.random() * cumulative_weights[-1], side="right"
            )
        )

    return sample_index


def _select_initial_centers(k: int, group: pa.Table) -> Iterator[Columns]:
    summary = reduce_summary(group, 4 * k * SUMMARY_PER_CENTROID, by_squared_distance)
    points = as_matrix(summary["features"])
    weights = summary["weight"].to_numpy()

    def run_kmeans(seed: int) -> np.ndarray:
        centroids = points[
            traverse_farthest_first(
                points, k, choose=by_squared_distance(weights, seed)
            ).picks
        ]
        for _ in range(STEPS_PER_START):
            labels = find_nearest_centers(points, centroids).center
            normalized_weights = weights / np.bincount(labels, weights)[labels]
            np.add.at(
                centroids,
                labels,
                (points - centroids[labels]) * normalized_weights[:, None],
            )
        return centroids

    candidates = [run_kmeans(seed) for seed in range(STARTS)]
    best = min(
        candidates,
        key=lambda centroids: weights
        @ find_nearest_centers(points, centroids).distance ** 2,
    )
    yield {"center_id": range(len(best)), "features": as_list_array(best)}
