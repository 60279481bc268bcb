"""Streaming jobs that incrementally maintain coresets and cluster centers."""

import logging
from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.functions.matrices import (
    SAFETY_FACTOR,
    as_matrix,
    find_nearest_centers,
    traverse_farthest_first,
)
from basketcover.functions.periods import day_of
from basketcover.functions.vectors import is_valid_point
from basketcover.operators.batches import Columns, to_column_dict, map_groups
from basketcover.operators.centers.assignment import assign_nearest_center
from basketcover.operators.centers.objective import score
from basketcover.operators.centers.robust import GROWTH, robust_centers
from basketcover.operators.centers.summaries import summarize
from basketcover.runtime import materialize
from basketcover.sinks.tables import PartitionedTable, SnapshotTable
from basketcover.streaming.base import StreamingJob
from basketcover.streaming.monitoring import filter_timestamped_points

logger = logging.getLogger(__name__)

CORESET = "point_id bigint, features array<double>, weight bigint, reach double, spacing double"

# Minimum factor by which the spacing grows on overflow, which limits the number of overflows.
LEAST_WIDENING = 1.25


class RunningCoreset(StreamingJob):
    """Maintain a coreset of at most ``size`` weighted representatives of an unbounded stream.

    Representatives are at least ``spacing`` apart, and each has a covering radius (``reach``) of
    at most twice that. Exceeding ``size`` proves that the spacing can safely grow, so neighbours
    are merged. This keeps the largest ``reach`` within eight times the optimal radius, regardless
    of the number of batches (Charikar et al. 1997).
    """

    def __init__(self, spark: SparkSession, dimension: int, folder: str, size: int):
        require_at_least(1, size=size)
        super().__init__(folder, SnapshotTable(spark, f"{folder}/coreset", CORESET))
        self.dimension, self.size = dimension, size

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid_point("features", self.dimension)).select(
            "point_id", "features"
        )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        coreset, uncovered = self.table.read(), batch
        while True:
            candidates = summarize(uncovered, self.size + 1).select(
                "point_id", "features"
            )
            pool = coreset.unionByName(candidates, allowMissingColumns=True)
            coreset = materialize(
                map_groups(pool, partial(_add_representatives, self.size), [CORESET])
            )
            centers = coreset.withColumnRenamed("point_id", "center_id")
            updated = materialize(
                _update_coreset_weights(coreset, assign_nearest_center(batch, centers))
            )
            radius_violation = updated.filter("new_reach > 2 * spacing").first()
            if radius_violation is None:
                return updated.select(*coreset.columns)
            assigned = assign_nearest_center(batch, centers, keep=["features"])
            uncovered = assigned.filter(
                F.col("distance") > 2 * radius_violation.spacing
            )


def _update_coreset_weights(coreset: DataFrame, assigned: DataFrame) -> DataFrame:
    center_stats = assigned.groupBy(F.col("center_id").alias("point_id")).agg(
        F.count("*").alias("n_new"), F.max("distance").alias("new_reach")
    )
    return coreset.join(center_stats, "point_id", "left").withColumns(
        {
            "weight": F.expr("weight + zeroifnull(n_new)"),
            "reach": F.greatest("reach", "new_reach"),
        }
    )


def _add_representatives(size: int, pool: pa.Table) -> Iterator[Columns]:
    """Add candidates (rows with null spacing) farther than the spacing from all representatives.

    New representatives have zero weight until the batch is assigned.
    """
    pool = pool.sort_by("point_id")
    selected = np.flatnonzero(pool["spacing"].is_valid()).tolist() or [0]
    zero_filled = {
        name: pool[name].fill_null(0) for name in ("weight", "reach", "spacing")
    }
    pool = pa.table({**to_column_dict(pool), **zero_filled})
    points = as_matrix(pool["features"])
    spacing = pool["spacing"].to_numpy().max()
    distances = find_nearest_centers(points, points[selected]).distance
    while len(selected) <= size and distances.max() > spacing:
        selected.append(distances.argmax())
        distances = np.minimum(
            distances, find_nearest_centers(points, points[selected[-1:]]).distance
        )
    if len(selected) > size:
        yield _merge_neighbours(pool, size, spacing)
    else:
        yield {
            **to_column_dict(pool.take(selected)),
            "spacing": np.full(len(selected), spacing),
        }


def _merge_neighbours(pool: pa.Table, size: int, spacing: float) -> Columns:
    """Increase the spacing and merge the pool into at most ``size`` representatives.

    The new spacing is an upper bound on every previous ``reach`` and every merge distance.
    """
    points = as_matrix(pool["features"])
    weight = pool["weight"].to_numpy()
    reach = pool["reach"].to_numpy()
    radii = traverse_farthest_first(points, size).radii
    spacing = max(LEAST_WIDENING * spacing, reach.max(), radii[-1])
    traversal = traverse_farthest_first(points, 1 + (radii[:-1] >= spacing).sum())
    merged_reach = np.where(weight > 0, reach + traversal.distance * SAFETY_FACTOR, 0)
    return {
        **to_column_dict(pool.take(traversal.picks)),
        "weight": traversal.totals(weight),
        "reach": traversal.totals(merged_reach, np.maximum),
        "spacing": np.full(len(traversal.picks), spacing),
    }


class RecentCenters(StreamingJob):
    """Publish k centers with z outliers for a sliding window of ``days`` days after every batch.

    Computing the exact objective as centers change requires the raw points, so ``window`` retains
    them, partitioned by date, until they expire. Centers are fitted on the per-batch, per-date
    ``summaries``, so usually only the objective has to scan the window.
    """

    def __init__(
        self,
        spark: SparkSession,
        dimension: int,
        folder: str,
        k: int,
        z: int,
        days: int,
    ):
        require_at_least(1, k=k, days=days)
        require_at_least(0, z=z)
        report_schema = (
            "window_end date, n_points bigint, center_ids array<bigint>, "
            "center_features array<array<double>>, objective double"
        )
        super().__init__(
            folder, SnapshotTable(spark, f"{folder}/centers", report_schema)
        )
        point_schema = "point_id bigint, features array<double>, day date"
        self.window = PartitionedTable(spark, f"{folder}/window", "day", point_schema)
        summary_schema = f"{point_schema}, weight bigint, reach double"
        self.summaries = PartitionedTable(
            spark, f"{folder}/summaries", "day", summary_schema
        )
        self.dimension = dimension
        self.k = k
        self.z = z
        self.days = days

    def prepare(self, stream: DataFrame) -> DataFrame:
        points = filter_timestamped_points(stream, self.dimension)
        return points.select("point_id", "features", day_of("recorded_at").alias("day"))

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        published = self.table.read()
        end = (
            batch.select("day")
            .union(published.select("window_end"))
            .agg(F.max("day"))
            .first()[0]
        )
        if end is None:
            return published
        start = date.fromordinal(max(1, end.toordinal() - self.days + 1))
        in_window = F.col("day") >= start
        self.window.write(batch_id, batch.filter(in_window))
        new_points = self.window.read_versions([batch_id])
        self.summaries.write(
            batch_id, summarize(new_points, GROWTH * (self.k + self.z + 1), ["day"])
        )
        for table in (self.window, self.summaries):
            if undeleted := table.expire(lambda day: date.fromisoformat(day) < start):
                logger.info(
                    "no longer needed, but written by an earlier application: %s",
                    undeleted,
                )
        points, summary = (
            table.read().filter(in_window) for table in (self.window, self.summaries)
        )
        centers = robust_centers(points, self.k, self.z, summary=summary)
        report = score(
            points, centers, self.z, sizes=summary.agg(F.sum("weight").alias("size"))
        )
        return report.select(F.lit(end).alias("window_end"), "*")
