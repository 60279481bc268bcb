"""Center selection, coreset construction and model fitting on the point tables."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcover.functions.periods import day_of
from basketcover.jobs.clustering import cluster_and_write, traverse_with_checkpoints
from basketcover.jobs.experiments import Setting, run_parameter_sweep
from basketcover.jobs.kcenter import solve_point_set
from basketcover.operators.centers import tuning
from basketcover.operators.centers.coresets import certify_lower_bound, build_coreset
from basketcover.operators.centers.density import fit_mixture, score_by_density
from basketcover.operators.centers.greedy import cover_greedily
from basketcover.operators.centers.guesses import InitialRadiusStrategy, SearchConfig
from basketcover.operators.centers.means import means_baseline
from basketcover.operators.centers.objective import label_points, score, score_by_weight
from basketcover.operators.centers.robust import (
    robust_centers,
    solve_with_outlier_share,
)
from basketcover.operators.centers.search import center_rows, radius_guesses, solve
from basketcover.operators.centers.two_round import solve_coresets, share_coresets
from basketcover.runtime import materialize, scratch_path
from basketcover.sources.tables import FEATURE_POINTS, PICKUPS, WEIGHTED_POINTS


def farthest_first_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 centers from the feature points by farthest-first traversal with checkpointing."""
    points = FEATURE_POINTS.points(spark, data_dir)
    return traverse_with_checkpoints(points, 20, scratch_path(spark, "traversal")).drop(
        "features"
    )


def weighted_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a coreset for each of 32 partitions of the feature points (k=10, z=50)."""
    return share_coresets(
        FEATURE_POINTS.points(spark, data_dir), size=10 + 50 + 1, n_shares=32
    )


def two_round_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 10 centers from the partition coresets, reproducibly on any Spark cluster."""
    coresets = materialize(weighted_coreset(spark, data_dir))
    solution = solve_coresets(
        coresets, k=10, z=50, first_guess=InitialRadiusStrategy.POSITIVE
    )
    return center_rows(solution).selectExpr(
        "center_order",
        "center_id AS point_id",
        "covered_weight",
        "final_radius",
        "guesses",
    )


def kcenter_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-round solver on the feature points over a grid of k, z and partition count."""
    configs = [Setting(*values) for values in product((10, 14), (25, 50), (16, 64))]
    points = FEATURE_POINTS.points(spark, data_dir)
    return run_parameter_sweep(points, configs, scratch_path(spark, "sweep"))


def greedy_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select the 10 densest pickup hotspots (radius 0.00105) and report coverage."""
    points = PICKUPS.points(spark, data_dir)
    hotspots = cover_greedily(points, k=10, radius=0.00105, dimension=PICKUPS.dimension)
    return hotspots.drop("features")


def weighted_kcenter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 3 centers per weighted set, with uncovered weight at most 10 (alpha=2)."""
    points = WEIGHTED_POINTS.points(spark, data_dir).filter("weight >= 0")
    return center_rows(
        solve(points, SearchConfig(k=3, z=10, alpha=2), by=["set_id"])
    ).selectExpr(
        "set_id",
        "center_order",
        "center_id AS point_id",
        "covered_weight",
        "final_radius",
    )


def weighted_set_objectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the objective per weighted set for k=3 and a total outlier weight of at most 10."""
    points = WEIGHTED_POINTS.points(spark, data_dir).filter("weight >= 0")
    centers = materialize(
        center_rows(solve(points, SearchConfig(k=3, z=10, alpha=2), by=["set_id"]))
    )
    return score_by_weight(points, centers, z=10, by=["set_id"])


def large_set_kcenter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact radius search on all pickups as a single set (k=10, z=100)."""
    return solve_point_set(PICKUPS.points(spark, data_dir), k=10, z=100)


def radius_search_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each radius guess and its uncovered weight per weighted set (alpha=0)."""
    points = WEIGHTED_POINTS.points(spark, data_dir).filter("weight >= 0")
    return radius_guesses(points, SearchConfig(k=3, z=10), by=["set_id"]).selectExpr(
        "set_id", "guess_no", "radius", "size(centers) AS n_centers", "uncovered_weight"
    )


def coreset_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all weighted sets into a 200-point coreset that preserves the total weight."""
    return build_coreset(
        WEIGHTED_POINTS.points(spark, data_dir).filter("weight > 0"), size=200
    )


def objective_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certify a lower bound on the optimal radius for the feature points (k=10, z=50)."""
    return certify_lower_bound(FEATURE_POINTS.points(spark, data_dir), k=10, z=50)


def cluster_with_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each pickup with the nearest of 10 centers, flagging the 100 farthest as outliers."""
    points = PICKUPS.points(spark, data_dir)
    return cluster_and_write(
        points, k=10, z=100, folder=scratch_path(spark, "clusters")
    )


def daily_kcenter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select centers for each day's pickups and compute their objective (k=6, z=3)."""
    points = _with_pickup_date(PICKUPS.points(spark, data_dir))
    group_cols = ["pickup_date"]
    centers = robust_centers(points, k=6, z=3, by=group_cols)
    return score(points, centers, z=3, by=group_cols).drop("center_features")


def daily_center_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each day's objective degrades when reusing the previous day's 6 centers."""
    return tuning.daily_drift(
        _with_pickup_date(PICKUPS.points(spark, data_dir)), "pickup_date", k=6, z=3
    )


def _with_pickup_date(pickups: DataFrame) -> DataFrame:
    timestamped_pickups = pickups.filter(F.isnotnull("recorded_at"))
    return timestamped_pickups.withColumn("pickup_date", day_of("recorded_at"))


def center_count_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the objective for even k from 2 to 20 (z=50), to help choose k."""
    return tuning.objective_by_count(
        FEATURE_POINTS.points(spark, data_dir), range(2, 21, 2), z=50
    )


def coreset_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure coreset error on the feature points for sizes of 16 to 256 per partition."""
    points = FEATURE_POINTS.points(spark, data_dir)
    return tuning.coreset_error_by_size(
        points, sizes=[16, 32, 64, 128, 256], n_shares=32
    )


def kcenter_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 12 centers from the feature points, allowing 1% of the points to be outliers."""
    return solve_with_outlier_share(
        FEATURE_POINTS.points(spark, data_dir), k=12, percent=1
    )


def kmeans_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means to the feature points and score it with the k-center objective (k=10, z=50)."""
    points = FEATURE_POINTS.points(spark, data_dir)
    return means_baseline(points, k=10, z=50, dimension=FEATURE_POINTS.dimension)


def density_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each feature point using a Gaussian mixture model.

    ``is_outlier`` is the distance-based label: it flags the 50 points farthest from 10 centers.
    """
    points = FEATURE_POINTS.points(spark, data_dir)
    labelled = label_points(
        points, robust_centers(points, k=10, z=50), z=50, keep=["features"]
    )
    model = fit_mixture(points, n_clusters=24, dimension=FEATURE_POINTS.dimension)
    return score_by_density(labelled.drop("center_id"), model)
