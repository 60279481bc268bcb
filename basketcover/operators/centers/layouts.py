"""Reports on layouts: sets of centers with ``layout_name``, ``center_id`` and ``features``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.functions.vectors import map_axes
from basketcover.operators.centers.assignment import (
    assign_nearest_center,
    find_centers_within_radius,
)
from basketcover.operators.centers.objective import farthest_points, label_points
from basketcover.operators.ranking import SKETCH_ACCURACY, top_rows
from basketcover.operators.skew import group_sizes
from basketcover.runtime import materialize, create_local_df

LAYOUT_KEYS = ["layout_name"]


def compute_center_weights(points: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the number of points nearest to each center and their maximum distance to it."""
    center_weights = (
        assign_nearest_center(points, layouts, per=LAYOUT_KEYS)
        .groupBy(*LAYOUT_KEYS, "center_id")
        .agg(F.count("*").alias("weight"), F.max("distance").alias("radius"))
    )
    centers = layouts.select(*LAYOUT_KEYS, "center_id")
    return centers.join(center_weights, centers.columns, "left").fillna(0, ["weight"])


def score_layouts(
    points: DataFrame, layouts: DataFrame, budgets: Sequence[int]
) -> DataFrame:
    """Compute each layout's objective for each outlier budget ``z`` in one pass over the points."""
    require_at_least(0, z=min(budgets))
    objectives = farthest_points(
        points, layouts, max(budgets) + 1, per=LAYOUT_KEYS
    ).selectExpr(*LAYOUT_KEYS, "rank - 1 AS z", "distance AS objective")
    layout_budgets = (
        layouts.select(*LAYOUT_KEYS)
        .distinct()
        .withColumn("z", F.explode(F.lit(list(budgets))))
    )
    return layout_budgets.join(objectives, [*LAYOUT_KEYS, "z"], "left").selectExpr(
        *LAYOUT_KEYS, "z", f"{points.count()}L AS n_points", "objective"
    )


def estimate_layouts(
    points: DataFrame, layouts: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate each layout's objective for each outlier percentage using a quantile sketch."""
    quantiles = [1 - percent / 100 for percent in percents]
    return (
        assign_nearest_center(points, layouts, per=LAYOUT_KEYS)
        .groupBy(*LAYOUT_KEYS)
        .agg(
            F.count("*").alias("n_points"),
            F.percentile_approx("distance", quantiles, SKETCH_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            "*", F.posexplode(F.lit(list(percents))).alias("place", "outlier_percent")
        )
        .selectExpr(
            *LAYOUT_KEYS,
            "outlier_percent",
            "n_points",
            "n_points * outlier_percent div 100 AS z",
            "estimates[place] AS objective_estimate",
        )
    )


def service_coverage(
    points: DataFrame, layouts: DataFrame, radii: Sequence[float]
) -> DataFrame:
    """Count points covered at least once, at least twice and never, per layout and ``radius``."""
    count_template = "count_if({} <= {}D)"
    count_exprs = [
        F.array(
            *[F.expr(count_template.format(column, radius)) for radius in radii]
        ).alias(name)
        for name, column in (("once", "distance"), ("twice", "second_distance"))
    ]
    coverage_counts = (
        assign_nearest_center(points, layouts, per=LAYOUT_KEYS, second=True)
        .groupBy(*LAYOUT_KEYS)
        .agg(F.count("*").alias("n"), *count_exprs)
    )
    return (
        layouts.select(*LAYOUT_KEYS)
        .distinct()
        .join(coverage_counts, LAYOUT_KEYS, "left")
        .select(
            "*", F.posexplode(F.lit([float(r) for r in radii])).alias("place", "radius")
        )
        .selectExpr(
            *LAYOUT_KEYS,
            "radius",
            "zeroifnull(once[place]) AS n_covered",
            "zeroifnull(twice[place]) AS n_backed_up",
            "zeroifnull(n - once[place]) AS n_uncovered",
        )
    )


def remove_covered(points: DataFrame, centers: DataFrame, radius: float) -> DataFrame:
    """Return ``point_id`` and ``features`` of the points with no center within ``radius``."""
    if not centers.isEmpty():
        points = assign_nearest_center(points, centers, keep=["features"]).filter(
            F.col("distance") > radius
        )
    return points.select("point_id", "features")


def compare_layouts(
    points: DataFrame, current: DataFrame, proposed: DataFrame
) -> DataFrame:
    """Return the point count and mean distances for each pair of current and proposed centers."""
    current_assignments = assign_nearest_center(
        points, current, keep=["features"]
    ).withColumnsRenamed(
        {"center_id": "current_center_id", "distance": "distance_before"}
    )
    return (
        assign_nearest_center(
            current_assignments, proposed, keep=["current_center_id", "distance_before"]
        )
        .groupBy("current_center_id", F.col("center_id").alias("proposed_center_id"))
        .agg(
            F.count("*").alias("n_points"),
            F.avg("distance_before").alias("mean_distance_before"),
            F.avg("distance").alias("mean_distance_after"),
        )
    )


def closure_impact(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Compute the added distance and resulting objective of closing each center individually.

    Requires at least two centers. Closing one reassigns only its own points, each to its
    second-nearest center. The new z + 1 farthest points are therefore among its z + 1 farthest
    reassigned points and the current z + 1 farthest, so one assignment suffices for all centers.
    """
    require_at_least(0, z=z)
    if centers.limit(2).count() < 2:
        centers = centers.limit(0)
    assigned = materialize(
        assign_nearest_center(points, centers, second=True).drop("point_id")
    )
    current_farthest = assigned.orderBy(F.desc("distance")).limit(z + 1)
    farthest_subquery = current_farthest.agg(
        F.collect_list(F.struct("center_id", "distance"))
    ).scalar()
    farthest_reassigned = (
        top_rows(assigned, [F.desc("second_distance")], z + 1, ["center_id"])
        .groupBy("center_id")
        .agg(F.collect_list("second_distance").alias("moved"))
    )
    # Check equality first to avoid NaN when both distances overflow to infinity.
    added_distance = F.expr(
        "sum(IF(second_distance = distance, 0, second_distance - distance)) AS added"
    )
    center_stats = assigned.groupBy("center_id").agg(
        F.count("*").alias("n"), added_distance
    )
    unaffected_distances = "filter(today, far -> far.center_id != center_id).distance"
    distances_desc = (
        f"sort_array(concat(coalesce(moved, array()), {unaffected_distances}), false)"
    )
    return (
        centers.join(center_stats, "center_id", "left")
        .join(farthest_reassigned, "center_id", "left")
        .withColumn("today", farthest_subquery)
        .selectExpr(
            "center_id",
            "zeroifnull(n) AS n_points",
            "zeroifnull(added) AS added_distance",
            f"get({distances_desc}, {z}) AS objective_without",
        )
    )


def choose_sites(
    points: DataFrame, sites: DataFrame, radius: float, count: int
) -> DataFrame:
    """Greedily select up to ``count`` sites, each covering the most points not yet covered.

    One pass counts the points by the set of sites that cover them. Selection then runs on those
    regions, whose number depends on the sites and not on the points.
    """
    require_at_least(1, count=count)
    regions = materialize(
        group_sizes(find_centers_within_radius(points, sites, radius), ["center_ids"])
    )
    n_uncovered = regions.agg(F.sum("size")).first()[0]
    selected_sites = []
    for pick_order in range(1, count + 1):
        regions_by_site = regions.selectExpr(
            "explode(center_ids) AS center_id", "size"
        ).groupBy("center_id")
        best = (
            regions_by_site.agg(F.sum("size").alias("gain"))
            .orderBy(F.desc("gain"), "center_id")
            .first()
        )
        if best is None:
            break
        n_uncovered -= best.gain
        selected_sites.append((pick_order, best.center_id, best.gain, n_uncovered))
        regions = regions.filter(~F.array_contains("center_ids", best.center_id))
    schema = "pick_order int, center_id bigint, n_covered bigint, n_uncovered bigint"
    return create_local_df(points.sparkSession, selected_sites, schema)


def profile_clusters(
    points: DataFrame, centers: DataFrame, z: int, dimension: int
) -> DataFrame:
    """Return each center's inlier and outlier counts, and inlier radius, mean distance and centroid."""
    inlier_filter = "FILTER (WHERE NOT is_outlier)"
    profiles = (
        label_points(points, centers, z, keep=["features"])
        .groupBy("center_id")
        .agg(
            F.expr("count_if(NOT is_outlier) AS n_inliers"),
            F.expr("count_if(is_outlier) AS n_outliers"),
            F.expr(f"max(distance) {inlier_filter} AS radius"),
            F.expr(f"avg(distance) {inlier_filter} AS mean_distance"),
            map_axes(f"avg(features[{{axis}}]) {inlier_filter}", dimension).alias(
                "centroid"
            ),
        )
        .withColumn("centroid", F.expr("IF(n_inliers > 0, centroid, NULL)"))
    )
    joined = centers.select("center_id").join(profiles, "center_id", "left")
    return joined.fillna(0, ["n_inliers", "n_outliers"])
