"""Plans for spatial proximity: pairwise distances, local density and hotspot detection."""

from pyspark.sql import DataFrame, SparkSession

from basketcover.operators.spatial import balls, components, neighbours, nets, pairs
from basketcover.plans.layouts import WITH_PICKUPS, with_points
from basketcover.sources.tables import FEATURE_POINTS, PICKUPS, WEIGHTED_POINTS

WITH_CLOSE_LOCATIONS = f"""{WITH_PICKUPS},
locations AS (
    SELECT features[1] AS x, features[2] AS y, min(point_id) AS id, count(*) AS n
    FROM points GROUP BY ALL),
close AS (
    SELECT a.*, b.id AS other_id, b.n AS other_n,
        sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
    FROM locations AS a JOIN locations AS b ON b.x BETWEEN a.x - 0.0006 AND a.x + 0.0006)"""


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all pairwise distances within each weighted point set."""
    points = WEIGHTED_POINTS.points(spark, data_dir)
    return pairs.distance_table(points, WEIGHTED_POINTS.dimension, by=["set_id"])


PAIRWISE_DISTANCES_SQL = f"""{with_points(WEIGHTED_POINTS)}
SELECT set_id, a.point_id AS point_a, b.point_id AS point_b,
    list_distance(a.features, b.features) AS distance
FROM points AS a JOIN points AS b USING (set_id) WHERE a.point_id < b.point_id
"""


def locations_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of distinct pickup locations that are at most 0.00025 apart."""
    return pairs.close_locations(
        PICKUPS.points(spark, data_dir), 0.00025, PICKUPS.dimension
    )


LOCATIONS_WITHIN_RADIUS_SQL = f"""{WITH_CLOSE_LOCATIONS}
SELECT id AS location_a, other_id AS location_b, distance, n * other_n AS n_point_pairs
FROM close WHERE id < other_id AND distance <= 0.00025
"""


def ball_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup's local density: the number of pickups within a radius of 0.00055."""
    return balls.compute_ball_weights(
        PICKUPS.points(spark, data_dir), 0.00055, PICKUPS.dimension
    )


BALL_WEIGHTS_SQL = f"""{WITH_CLOSE_LOCATIONS}
SELECT point_id, sum(other_n)::BIGINT AS ball_weight
FROM points JOIN close ON features[1] = x AND features[2] = y
WHERE distance <= 0.00055 GROUP BY ALL
"""


def approx_ball_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pickup's local density, bounded by the counts at radii 0.009 and 0.011."""
    points = PICKUPS.points(spark, data_dir)
    return balls.estimate_ball_weights(
        points, radius=0.01, slack=0.001, dimension=PICKUPS.dimension
    )


def isolated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 pickups farthest from their fifth nearest neighbour."""
    points = PICKUPS.points(spark, data_dir)
    return neighbours.most_isolated(points, PICKUPS.dimension, nth=5, count=100)


def approx_nearest_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's approximate nearest neighbour, within 1.2 times the minimum distance."""
    points = FEATURE_POINTS.points(spark, data_dir)
    return neighbours.near_neighbours(points, FEATURE_POINTS.dimension, slack=1.2)


def radius_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the connected components formed by linking pickups at most 0.00025 apart."""
    return components.label_components(
        PICKUPS.points(spark, data_dir), 0.00025, PICKUPS.dimension
    )


def dense_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label density-based clusters of pickups with at least five pickups within 0.00025.

    The density threshold prevents noise points from connecting separate clusters.
    """
    points = PICKUPS.points(spark, data_dir)
    return components.label_dense_spots(
        points, 0.00025, min_weight=5, dimension=PICKUPS.dimension
    )


def radius_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to a center within 0.00205, keeping centers more than 0.00205 apart."""
    return nets.cover_with_net(
        PICKUPS.points(spark, data_dir), 0.00205, PICKUPS.dimension
    )
