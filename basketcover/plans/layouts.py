"""Plans that evaluate manually defined center layouts against the points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcover.operators.centers import layouts
from basketcover.operators.centers.assignment import assign_nearest_center
from basketcover.operators.centers.capacities import assign_within_capacity
from basketcover.operators.centers.enclosing import refine_cluster_centers
from basketcover.operators.centers.means import refit_trimmed
from basketcover.operators.centers.objective import farthest_points
from basketcover.operators.centers.silhouettes import estimate_silhouettes
from basketcover.sources.tables import FEATURE_POINTS, PICKUPS, PointTable


def with_points(table: PointTable) -> str:
    """Build CTEs for valid ``points`` and ``centers``, ranking each point's centers by distance.

    The rank is in the ``choice`` column.
    """
    finite_count = "len([x FOR x IN features IF isfinite(x)])"
    valid_predicate = (
        f"len(features) = {table.dimension} AND {finite_count} = {table.dimension}"
    )
    deltas = [
        f"(p.features[{axis}] - c.features[{axis}])"
        for axis in range(1, table.dimension + 1)
    ]
    return f"""
WITH points AS (FROM {table.name} WHERE {valid_predicate}),
centers AS (FROM center_layouts WHERE {valid_predicate}),
choices AS NOT MATERIALIZED (
    SELECT p.*, layout_name, center_id,
        sqrt({" + ".join(f"{delta} * {delta}" for delta in deltas)}) AS distance,
        row_number() OVER (PARTITION BY layout_name, point_id ORDER BY distance, center_id)
            AS choice
    FROM points AS p, centers AS c),
assigned AS NOT MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY layout_name ORDER BY distance DESC, point_id) AS place
    FROM choices WHERE choice = 1)"""


WITH_PICKUPS = with_points(PICKUPS)
WITH_FEATURE_POINTS = with_points(FEATURE_POINTS)


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup's nearest stand and the distance to it."""
    return assign_nearest_center(
        PICKUPS.points(spark, data_dir), PICKUPS.layout(spark, data_dir, "stands")
    )


NEAREST_CENTER_SQL = f"""{WITH_PICKUPS}
SELECT point_id, center_id, distance FROM choices WHERE layout_name = 'stands' AND choice = 1
"""


def center_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each layout's centers by the number of pickups nearest to them."""
    return layouts.compute_center_weights(
        PICKUPS.points(spark, data_dir), PICKUPS.layouts(spark, data_dir)
    )


CENTER_LOADS_SQL = f"""{WITH_PICKUPS}
SELECT layout_name, center_id, count(point_id) AS weight, max(distance) AS radius
FROM centers LEFT JOIN assigned USING (layout_name, center_id) GROUP BY ALL
"""


def trimmed_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each layout's k-center objective with 0, 10, 100 and 1000 outliers."""
    points = PICKUPS.points(spark, data_dir)
    centers = PICKUPS.layouts(spark, data_dir)
    return layouts.score_layouts(points, centers, budgets=[0, 10, 100, 1000])


TRIMMED_RADIUS_SQL = f"""{WITH_PICKUPS}
SELECT layout_name, z, count(point_id) AS n_points, max(distance) FILTER (place > z) AS objective
FROM (SELECT DISTINCT layout_name, unnest([0, 10, 100, 1000]) AS z FROM centers)
LEFT JOIN assigned USING (layout_name) GROUP BY layout_name, z
"""


def approx_trimmed_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each layout's k-center objective with 1%, 5%, 10% and 50% outliers."""
    points = PICKUPS.points(spark, data_dir)
    centers = PICKUPS.layouts(spark, data_dir)
    return layouts.estimate_layouts(points, centers, percents=[1, 5, 10, 50])


def farthest_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 feature points farthest from their nearest prototype."""
    prototypes = FEATURE_POINTS.layout(spark, data_dir, "prototypes")
    outliers = farthest_points(
        FEATURE_POINTS.points(spark, data_dir), prototypes, count=50
    )
    return outliers.selectExpr(
        "rank AS outlier_rank", "point_id", "center_id", "distance"
    )


FARTHEST_OUTLIERS_SQL = f"""{WITH_FEATURE_POINTS}
SELECT place::INTEGER AS outlier_rank, point_id, center_id, distance
FROM assigned WHERE layout_name = 'prototypes' AND place <= 50
"""


def uncovered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups with no stand within a radius of 0.01."""
    points = PICKUPS.points(spark, data_dir)
    stands = PICKUPS.layout(spark, data_dir, "stands")
    return layouts.remove_covered(points, stands, radius=0.01).selectExpr(
        "point_id", "features[0] AS latitude", "features[1] AS longitude"
    )


UNCOVERED_POINTS_SQL = f"""{WITH_PICKUPS}
SELECT point_id, features[1] AS latitude, features[2] AS longitude
FROM points ANTI JOIN (FROM choices WHERE layout_name = 'stands' AND distance <= 0.01)
USING (point_id)
"""


def layout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups with coverage, backup coverage and no coverage per layout and radius."""
    points = PICKUPS.points(spark, data_dir)
    centers = PICKUPS.layouts(spark, data_dir)
    coverage = layouts.service_coverage(
        points, centers, radii=[0.005, 0.01, 0.02, 0.05]
    )
    scaled_df = coverage.withColumn("radius", F.expr("int(rint(radius * 1000))"))
    return scaled_df.withColumnRenamed("radius", "radius_milli")


LAYOUT_COVERAGE_SQL = f"""{WITH_PICKUPS}
SELECT layout_name, radius_milli,
    count(*) FILTER (choice = 1 AND distance <= radius_milli / 1000) AS n_covered,
    count(*) FILTER (choice = 2 AND distance <= radius_milli / 1000) AS n_backed_up,
    count(*) FILTER (choice = 1) - n_covered AS n_uncovered
FROM (SELECT DISTINCT layout_name, unnest([5, 10, 20, 50]) AS radius_milli FROM centers)
LEFT JOIN (FROM choices WHERE choice <= 2) USING (layout_name) GROUP BY layout_name, radius_milli
"""


def layout_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how pickups would be reassigned from the current to the proposed centers."""
    current, proposed = (
        PICKUPS.layout(spark, data_dir, name) for name in ("current", "proposed")
    )
    return layouts.compare_layouts(PICKUPS.points(spark, data_dir), current, proposed)


LAYOUT_REASSIGNMENT_SQL = f"""{WITH_PICKUPS}
SELECT a.center_id AS current_center_id, b.center_id AS proposed_center_id, count(*) AS n_points,
    avg(a.distance) AS mean_distance_before, avg(b.distance) AS mean_distance_after
FROM assigned AS a JOIN assigned AS b USING (point_id)
WHERE a.layout_name = 'current' AND b.layout_name = 'proposed' GROUP BY ALL
"""


def center_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the added distance and resulting objective from closing each current center."""
    points = PICKUPS.points(spark, data_dir)
    current = PICKUPS.layout(spark, data_dir, "current")
    return layouts.closure_impact(points, current, z=100)


CENTER_CLOSURE_IMPACT_SQL = f"""{WITH_PICKUPS},
layout AS (FROM centers WHERE layout_name = 'current' QUALIFY count(*) OVER () > 1),
closures AS (
    SELECT layout.center_id, point_id, bool_or(closed AND choice = 1) AS moves,
        min(distance) AS today, min(distance) FILTER (NOT closed) AS afterwards
    FROM layout JOIN choices USING (layout_name),
        (SELECT layout.center_id = choices.center_id AS closed)
    WHERE choices.layout_name = 'current' AND choice <= 2 GROUP BY ALL)
SELECT center_id, count(*) FILTER (moves) AS n_points,
    coalesce(sum(afterwards - today), 0) AS added_distance,
    max(afterwards, 101)[101] AS objective_without
FROM layout LEFT JOIN closures USING (center_id) GROUP BY center_id
"""


def site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten stands to maximize pickup coverage within a radius of 0.01."""
    points = PICKUPS.points(spark, data_dir)
    stands = PICKUPS.layout(spark, data_dir, "stands")
    return layouts.choose_sites(points, stands, radius=0.01, count=10)


def trimmed_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the proposed centers with five iterations of trimmed k-means.

    Each iteration excludes the 100 farthest pickups.
    """
    points = PICKUPS.points(spark, data_dir)
    proposed = PICKUPS.layout(spark, data_dir, "proposed")
    centroids = refit_trimmed(
        points, proposed, z=100, passes=5, dimension=PICKUPS.dimension
    )
    return centroids.selectExpr(
        "center_id", "features[0] AS latitude", "features[1] AS longitude", "n_points"
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, radius, mean distance and centroid per cluster, excluding 50 outliers."""
    points = FEATURE_POINTS.points(spark, data_dir)
    prototypes = FEATURE_POINTS.layout(spark, data_dir, "prototypes")
    return layouts.profile_clusters(
        points, prototypes, z=50, dimension=FEATURE_POINTS.dimension
    )


CLUSTER_PROFILES_SQL = f"""{WITH_FEATURE_POINTS},
axes AS (
    SELECT center_id, axis, avg(x) AS mean
    FROM (SELECT *, unnest(features) AS x, generate_subscripts(features, 1) AS axis FROM assigned)
    WHERE place > 50 GROUP BY ALL)
FROM (
    SELECT center_id, count(*) FILTER (place > 50) AS n_inliers,
        count(*) FILTER (place <= 50) AS n_outliers, max(distance) FILTER (place > 50) AS radius,
        avg(distance) FILTER (place > 50) AS mean_distance
    FROM centers LEFT JOIN assigned USING (layout_name, center_id)
    WHERE layout_name = 'prototypes' GROUP BY ALL)
LEFT JOIN (SELECT center_id, list(mean ORDER BY axis) AS centroid FROM axes GROUP BY ALL)
USING (center_id)
"""


def cluster_enclosing_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recenter each prototype so the radius enclosing its inliers is within 4% of the minimum."""
    points = FEATURE_POINTS.points(spark, data_dir)
    prototypes = FEATURE_POINTS.layout(spark, data_dir, "prototypes")
    return refine_cluster_centers(
        points, prototypes, 50, FEATURE_POINTS.dimension, excess=0.04
    )


def capacitated_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every pickup to a current center, capping each at 1.5 times the average load.

    The added distance is at most 1.2 times the optimum.
    """
    points = PICKUPS.points(spark, data_dir)
    current = PICKUPS.layout(spark, data_dir, "current")
    return assign_within_capacity(points, current, headroom=1.5, excess=0.2)


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current center's mean silhouette to within 0.01, excluding 100 outliers."""
    points = PICKUPS.points(spark, data_dir)
    current = PICKUPS.layout(spark, data_dir, "current")
    return estimate_silhouettes(
        points, current, z=100, dimension=PICKUPS.dimension, error=0.01
    )
