"""Approximate minimum enclosing ball of each cluster, computed from a pool of its extreme points.

The pool's minimum enclosing radius is a lower bound on the cluster's. Each scan measures the true
radius around the pool's center and adds the farthest points, until the gap is within tolerance. The
required pool size is independent of the cluster size (Badoiu and Clarkson 2003).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_positive
from basketcover.functions.matrices import as_matrix, row_norms
from basketcover.functions.vectors import distance
from basketcover.operators.batches import Columns, map_groups
from basketcover.operators.centers.objective import label_points
from basketcover.operators.ranking import top_rows
from basketcover.operators.skew import join_lookup
from basketcover.runtime import materialize, union_all

CLUSTER_KEYS = ["center_id"]
EXTREMES_PER_SCAN = 256

# Fraction of the ``excess`` tolerance allowed for approximating the pool's own enclosing ball.
POOL_SHARE = 0.1
MIN_SQUARED_DISTANCE = np.finfo(float).smallest_normal


def refine_cluster_centers(
    points: DataFrame, centers: DataFrame, z: int, dimension: int, excess: float
) -> DataFrame:
    """Compute a refined ``ball_center`` for each center that has inliers.

    ``radius_after`` is exact for the refined center, is within the relative tolerance ``excess`` of
    the minimum, and never exceeds ``radius_before``.
    """
    require_positive(excess=excess)
    labelled = label_points(points, centers, z, keep=["features"])
    inliers = materialize(labelled.filter("NOT is_outlier").drop("is_outlier"))
    initial_stats = inliers.groupBy("center_id").agg(
        F.count("*").alias("n_inliers"), F.max("distance").alias("radius_before")
    )
    return (
        initial_stats.join(
            _fit_enclosing_balls(inliers, dimension, excess), "center_id"
        )
        .join(centers, "center_id")
        .selectExpr(
            *initial_stats.columns,
            "IF(radius < radius_before, ball_center, features) AS ball_center",
            "least(radius, radius_before) AS radius_after",
        )
    )


def _select_extreme_points(points: DataFrame) -> DataFrame:
    order = [F.desc("distance"), "point_id"]
    return materialize(top_rows(points, order, EXTREMES_PER_SCAN, CLUSTER_KEYS))


def _fit_enclosing_balls(
    members: DataFrame, dimension: int, excess: float
) -> DataFrame:
    pool = _select_extreme_points(members).select(*CLUSTER_KEYS, "features")
    converged = []
    columns = ["ball_center array<double>", "acceptable double"]
    while True:
        candidates = materialize(
            map_groups(pool, partial(_fit_ball_center, excess), columns, CLUSTER_KEYS)
        )
        center_distance = distance("features", "ball_center", dimension)
        extremes = _select_extreme_points(
            join_lookup(members, candidates, CLUSTER_KEYS).withColumn(
                "distance", center_distance
            )
        )
        balls = extremes.filter("rank = 1").withColumnRenamed("distance", "radius")
        converged.append(balls.filter("radius <= acceptable"))
        unconverged = balls.filter("radius > acceptable")
        if unconverged.isEmpty():
            return union_all(converged).select(*CLUSTER_KEYS, "ball_center", "radius")
        pool = pool.union(extremes.select(*pool.columns)).join(
            unconverged, CLUSTER_KEYS, "left_semi"
        )


def _fit_ball_center(excess: float, pool: pa.Table) -> Iterator[Columns]:
    """Yield a center for the pool and the largest cluster radius certified to be within tolerance.

    The center is a weighted mean of the points, and the square root of the weighted variance is a
    lower bound on any enclosing radius. Each step shifts weight to the farthest point (Frank-Wolfe).
    """
    points = np.unique(as_matrix(pool["features"]), axis=0)
    # Use offsets to preserve precision when a tiny cluster lies far from the origin.
    offsets = points - points[0]
    center, variance = offsets[0], 0.0
    while True:
        sq_distances = row_norms(offsets - center) ** 2
        max_sq_distance = sq_distances.max()
        if (
            not np.inf
            > max_sq_distance
            > max((1 + POOL_SHARE * excess) ** 2 * variance, MIN_SQUARED_DISTANCE)
        ):
            break
        step_size = (1 - variance / max_sq_distance) / 2
        center = center + step_size * (offsets[sq_distances.argmax()] - center)
        variance = (1 - step_size) * (variance + step_size * max_sq_distance)
    # The second term of the max wins only when doubles cannot represent a better center or its squared distances.
    center = points[0] + center
    acceptable_radius = max(
        (1 + excess) * np.sqrt(variance), row_norms(points - center).max()
    )
    yield {"ball_center": [center], "acceptable": [acceptable_radius]}
