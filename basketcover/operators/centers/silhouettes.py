"""Mean silhouette scores (Rousseeuw 1987) with a guaranteed error bound and no all-pairs distances.

Each cluster is split into cells. The mean distance from a point to a cell is at least the distance
d to its centroid and at most sqrt(d^2 + cell variance). This gives lower and upper bounds on every
point's silhouette. Cells are refined until the bounds are within the requested error.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_positive
from basketcover.functions.matrices import (
    as_matrix,
    iter_row_chunks,
    pairwise_distances,
)
from basketcover.functions.vectors import distance, map_axes
from basketcover.operators.batches import (
    Columns,
    PartialAggregation,
    map_batches_with_side_input,
)
from basketcover.operators.centers.assignment import assign_nearest_center
from basketcover.operators.centers.means import by_squared_distance
from basketcover.operators.centers.objective import label_points
from basketcover.operators.centers.summaries import representatives
from basketcover.operators.spatial.locations import distinct_locations
from basketcover.runtime import materialize

FIRST_CELLS, GROWTH = 64, 4

MEMBER = ["cluster", "point_id", "weight"]
SUMS = [
    *(f"{name} bigint" for name in (*MEMBER, "other", "n")),
    "low double",
    "high double",
]


def estimate_silhouettes(
    points: DataFrame, centers: DataFrame, z: int, dimension: int, error: float
) -> DataFrame:
    """Return ``n_inliers`` and a ``silhouette_estimate`` within ``error`` per center with inliers.

    The z points farthest from their centers are excluded. A point's silhouette is 0 if it is in a
    singleton cluster, if there is no other cluster, or if both its mean distances are 0.
    """
    require_positive(error=error)
    inliers = label_points(points, centers, z, keep=["features"]).filter(
        "NOT is_outlier"
    )
    assignments = inliers.withColumnRenamed("center_id", "cluster")
    members = materialize(distinct_locations(assignments, dimension, ["cluster"]))
    n_cells = FIRST_CELLS
    while True:
        bounds = materialize(
            _silhouette_bounds(members, _summarize_cells(members, n_cells, dimension))
        )
        if bounds.filter(F.col("high") - F.col("low") > 2 * error).isEmpty():
            estimate_sql = "(low + high) / 2 AS silhouette_estimate"
            return bounds.selectExpr("cluster AS center_id", "n_inliers", estimate_sql)
        n_cells *= GROWTH


def _summarize_cells(members: DataFrame, n_cells: int, dimension: int) -> DataFrame:
    """Aggregate members by nearest seed into ``cluster``, ``weight``, centroid and ``variance``."""
    seeds = representatives(members, n_cells, ["cluster"], by_squared_distance)
    seeds = seeds.selectExpr("cluster", "point_id AS center_id", "features")
    mean_sql = "sum(weight * features[{axis}]) / sum(weight)"
    centroid = map_axes(
        f"IF(count(*) = 1, first(features[{{axis}}]), {mean_sql})", dimension
    )
    moments = (
        assign_nearest_center(members, seeds, ["cluster"], keep=["features", "weight"])
        .groupBy("cluster", "center_id")
        .agg(
            F.sum("weight").alias("weight"),
            centroid.alias("centroid"),
            F.expr("sum(weight * distance * distance) / sum(weight) AS spread"),
        )
    )
    raw_variance = F.col("spread") - distance("centroid", "features", dimension) ** 2
    variance = F.greatest(F.nanvl(raw_variance, "spread"), F.lit(0.0)).alias("variance")
    cells = moments.join(seeds, ["cluster", "center_id"])
    return materialize(cells.select("cluster", "weight", "centroid", variance))


def _silhouette_bounds(members: DataFrame, cells: DataFrame) -> DataFrame:
    def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("n", "low", "high")]
        return partial_sums.groupBy(*MEMBER, "other").agg(*sum_exprs)

    def build_mean_distances_sql(bound: str) -> list[str]:
        return [
            f"min(IF(other = cluster, try_divide({bound}, n - 1), NULL)) AS a_{bound}",
            f"min(IF(other = cluster, NULL, {bound} / n)) AS b_{bound}",
        ]

    def build_mean_silhouette_sql(a: str, b: str) -> str:
        silhouette_sql = (
            f"zeroifnull(nanvl(try_divide({b} - {a}, greatest({a}, {b})), 0))"
        )
        return f"sum(weight * {silhouette_sql}) / sum(weight)"

    partial_agg = PartialAggregation(partial(_distance_sums, False), merge_partial_sums)
    return (
        map_batches_with_side_input(
            members, cells, partial(_distance_sums, True), SUMS, in_parts=partial_agg
        )
        .groupBy(*MEMBER)
        .agg(
            *map(
                F.expr,
                build_mean_distances_sql("low") + build_mean_distances_sql("high"),
            )
        )
        .groupBy("cluster")
        .agg(
            F.sum("weight").alias("n_inliers"),
            F.expr(f"{build_mean_silhouette_sql('a_high', 'b_low')} AS low"),
            F.expr(f"{build_mean_silhouette_sql('a_low', 'b_high')} AS high"),
        )
    )


def _distance_sums(
    has_all_cells: bool, members: pa.Table, cells: pa.Table
) -> Iterator[Columns]:
    """Bound the total distance from each member to the ``n`` points of each ``other`` cluster.

    If ``has_all_cells`` is set, emit only the member's own cluster and its nearest other cluster.
    """
    cells = cells.sort_by("cluster")
    clusters, offsets = np.unique(cells["cluster"].to_numpy(), return_index=True)
    weights = cells["weight"].to_numpy()
    variances = cells["variance"].to_numpy()
    points = as_matrix(members["features"])
    centroids = as_matrix(cells["centroid"])
    sums = np.empty((2, len(points), len(clusters)))
    sizes = np.add.reduceat(weights, offsets)
    for chunk in iter_row_chunks(len(points), len(centroids)):
        distances = pairwise_distances(points[chunk], centroids)
        sums[0, chunk] = np.add.reduceat(distances * weights, offsets, axis=1)
        sums[1, chunk] = np.add.reduceat(
            np.sqrt(distances * distances + variances) * weights, offsets, axis=1
        )
    is_own_cluster = members["cluster"].to_numpy()[:, None] == clusters
    means = np.where(is_own_cluster, np.inf, sums / sizes)
    is_nearest = (means == means.min(axis=2, keepdims=True)).any(axis=0)
    member_indices, cluster_indices = np.nonzero(
        is_own_cluster | is_nearest | (not has_all_cells)
    )
    yield {
        **{name: members[name].take(member_indices) for name in MEMBER},
        "other": clusters[cluster_indices],
        "n": sizes[cluster_indices],
        "low": sums[0, member_indices, cluster_indices],
        "high": sums[1, member_indices, cluster_indices],
    }
