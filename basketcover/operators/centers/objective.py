"""The k-center objective with z outliers: the maximum distance after excluding z points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.operators.centers.assignment import assign_nearest_center
from basketcover.operators.ranking import top_rows
from basketcover.operators.skew import group_sizes


def farthest_points(
    points: DataFrame,
    centers: DataFrame,
    count: int,
    by: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Rank the ``count`` points farthest from their centers, breaking ties by lowest id."""
    require_at_least(0, count=count)
    assignments = assign_nearest_center(points, centers, by, per, farthest=count)
    return top_rows(assignments, [F.desc("distance"), "point_id"], count, [*by, *per])


def score(
    points: DataFrame,
    centers: DataFrame,
    z: int,
    by: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return ``n_points``, sorted ``center_ids``, ``center_features`` and ``objective`` per group.

    The objective is null for groups with at most z points. Pass ``sizes`` to avoid recounting rows.
    """
    require_at_least(0, z=z)
    farthest_inliers = farthest_points(points, centers, z + 1, by).filter(
        F.col("rank") > z
    )
    center_structs = centers.select(
        *by, F.struct("center_id", "features").alias("center")
    )
    return (
        (group_sizes(points, by) if sizes is None else sizes)
        .unionByName(farthest_inliers.select(*by, "distance"), allowMissingColumns=True)
        .unionByName(center_structs, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.max("size").alias("n_points"),
            F.expr("sort_array(collect_list(center)).center_id AS center_ids"),
            F.expr("sort_array(collect_list(center)).features AS center_features"),
            F.max("distance").alias("objective"),
        )
    )


def score_by_weight(
    points: DataFrame, centers: DataFrame, z: int, by: Sequence[str]
) -> DataFrame:
    """Return ``total_weight``, ``n_centers``, ``objective`` and ``outlier_weight`` per group.

    The objective is the smallest distance beyond which the total weight is at most z. It is null
    if the group's total weight is at most z, and zero-weight groups are omitted. Weights are
    integers, so only the z + 1 farthest points with positive weight are needed.
    """
    require_at_least(0, z=z)
    weighted_points = points.filter("weight > 0")
    sort_order = [F.desc("distance"), "point_id"]
    assignments = assign_nearest_center(
        weighted_points, centers, by, keep=["weight"], farthest=z + 1
    )
    farthest = top_rows(assignments, sort_order, z + 1, by)
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(sort_order[0])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    objectives = (
        farthest.groupBy(*by, "distance")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "outlier_weight", F.zeroifnull(F.sum("weight").over(preceding_window))
        )
        .filter(f"outlier_weight <= {z} AND weight > {z} - outlier_weight")
        .selectExpr(*by, "distance AS objective", "outlier_weight")
    )
    return (
        weighted_points.groupBy(*by)
        .agg(F.sum("weight").alias("total_weight"))
        .join(centers.groupBy(*by).agg(F.expr("int(count(*)) AS n_centers")), list(by))
        .join(objectives, list(by), "left")
    )


def label_points(
    points: DataFrame, centers: DataFrame, z: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Assign each point to its nearest center and flag the z farthest with ``is_outlier``.

    A first pass finds the cutoff outlier. Comparing against that row avoids a sort and a join.
    """
    cutoff = farthest_points(points, centers, z).orderBy(F.desc("rank")).first()
    is_outlier = F.lit(False)
    if cutoff is not None:
        is_tied_outlier = (F.col("distance") == cutoff.distance) & (
            F.col("point_id") <= cutoff.point_id
        )
        is_outlier = (F.col("distance") > cutoff.distance) | is_tied_outlier
    return assign_nearest_center(points, centers, keep=keep).withColumn(
        "is_outlier", is_outlier
    )
