"""Streaming jobs that score points against fixed centers. Invalid points are skipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.functions.periods import day_of, hour_start
from basketcover.functions.vectors import is_valid_point
from basketcover.operators.centers.assignment import assign_nearest_center
from basketcover.operators.ranking import top_rows
from basketcover.operators.skew import group_sizes
from basketcover.sinks.tables import LogTable, UpsertTable
from basketcover.streaming.base import StreamingJob


def filter_timestamped_points(stream: DataFrame, dimension: int) -> DataFrame:
    """Return the valid points with a non-null ``recorded_at``."""
    return stream.filter(
        is_valid_point("features", dimension) & F.isnotnull("recorded_at")
    )


class OutlierAlerts(StreamingJob):
    """Emit one alert for each point farther than ``threshold`` from its nearest center."""

    def __init__(
        self, centers: DataFrame, dimension: int, folder: str, threshold: float
    ):
        schema = "point_id bigint, center_id bigint, distance double"
        super().__init__(
            folder, LogTable(centers.sparkSession, f"{folder}/alerts", schema)
        )
        self.centers = centers
        self.dimension = dimension
        self.threshold = threshold

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid_point("features", self.dimension))

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return assign_nearest_center(batch, self.centers).filter(
            F.col("distance") > self.threshold
        )


class HourlyLoads(StreamingJob):
    """Track the point count and maximum distance per wall-clock hour and center."""

    KEYS = ("hour_start", "center_id")

    def __init__(self, centers: DataFrame, dimension: int, folder: str):
        schema = (
            "hour_start timestamp_ntz, center_id bigint, n_points bigint, radius double"
        )
        table = UpsertTable(centers.sparkSession, f"{folder}/loads", self.KEYS, schema)
        super().__init__(folder, table)
        self.centers, self.dimension = centers, dimension

    def prepare(self, stream: DataFrame) -> DataFrame:
        points = filter_timestamped_points(stream, self.dimension)
        return points.withColumn("hour_start", hour_start("recorded_at"))

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return (
            assign_nearest_center(batch, self.centers, keep=["hour_start"])
            .groupBy(*self.KEYS)
            .agg(F.count("*").alias("n_new"), F.max("distance").alias("new_radius"))
            .join(self.table.read(), list(self.KEYS), "left")
            .selectExpr(
                *self.KEYS,
                "n_new + zeroifnull(n_points) AS n_points",
                "greatest(new_radius, radius) AS radius",
            )
        )


class DailyObjective(StreamingJob):
    """Track the daily k-center objective and the z outliers it excludes.

    State per date is bounded: only the point count and the z + 1 farthest points are stored.
    """

    def __init__(self, centers: DataFrame, dimension: int, folder: str, z: int):
        require_at_least(0, z=z)
        farthest_type = "array<struct<closeness: double, point_id: bigint>>"
        schema = f"pickup_date date, n_points bigint, farthest {farthest_type}"
        table = UpsertTable(
            centers.sparkSession, f"{folder}/dates", ["pickup_date"], schema
        )
        super().__init__(folder, table)
        self.centers = centers
        self.dimension = dimension
        self.z = z

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timestamped_points(stream, self.dimension).withColumn(
            "pickup_date", day_of("recorded_at")
        )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        assigned = assign_nearest_center(batch, self.centers, keep=["pickup_date"])
        merged_farthest_sql = "concat(new_farthest, coalesce(farthest, array()))"
        return (
            top_rows(
                assigned, [F.desc("distance"), "point_id"], self.z + 1, ["pickup_date"]
            )
            .groupBy("pickup_date")
            .agg(
                F.expr(
                    "collect_list(struct(-distance AS closeness, point_id)) AS new_farthest"
                )
            )
            .join(group_sizes(batch, ["pickup_date"], "n_new"), "pickup_date")
            .join(self.table.read(), "pickup_date", "left")
            .selectExpr(
                "pickup_date",
                "n_new + zeroifnull(n_points) AS n_points",
                f"slice(sort_array({merged_farthest_sql}), 1, {self.z + 1}) AS farthest",
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "pickup_date",
            "n_points",
            f"slice(farthest, 1, {self.z}).point_id AS outlier_ids",
            f"abs(get(farthest, {self.z}).closeness) AS objective",
        )
