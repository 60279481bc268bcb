"""Weighted coresets of a full table, and the lower bound that they certify."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.operators.centers.assignment import assign_nearest_center
from basketcover.operators.centers.summaries import summarize
from basketcover.operators.centers.traversal import farthest_first, traverse_in_tasks
from basketcover.operators.spatial.locations import with_unit_weights
from basketcover.runtime import materialize, create_local_df


def _compute_center_weights(
    points: DataFrame, selected: DataFrame, size: int
) -> DataFrame:
    centers = selected.filter(F.col("pick_order") <= size).withColumnRenamed(
        "point_id", "center_id"
    )
    return materialize(
        assign_nearest_center(with_unit_weights(points), centers, keep=["weight"])
        .groupBy(F.col("center_id").alias("point_id"))
        .agg(F.sum("weight").alias("weight"), F.max("distance").alias("radius"))
    )


def _select_separated_centers(
    points: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``size + 1`` centers, and the weights and radii of the first ``size``.

    Those radii are at most twice the minimum separation of their centers. Traversing a summary takes
    one scan and almost always meets this bound; otherwise, fall back to the exact traversal.
    """
    selected = materialize(traverse_in_tasks(summarize(points, size + 1), size + 1))
    center_weights = _compute_center_weights(points, selected, size)
    min_separation = (
        selected.filter(F.col("pick_order") <= size).agg(F.min("radius")).first()[0]
    )
    if center_weights.filter(F.col("radius") > 2 * (min_separation or 0)).isEmpty():
        return selected, center_weights
    selected = materialize(farthest_first(points, size + 1))
    return selected, _compute_center_weights(points, selected, size)


def build_coreset(points: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` representatives with the ``weight`` and ``radius`` of their clusters.

    The largest radius is at most four times the optimum for that number of centers.
    """
    require_at_least(1, size=size)
    return _select_separated_centers(points, size)[1]


def certify_lower_bound(points: DataFrame, k: int, z: int) -> DataFrame:
    """Return one row with k + z + 1 witnesses and ``lower_bound``, half their minimum separation.

    Any solution with k centers and z outliers has two witnesses in the same cluster, so its
    objective cannot be lower. The bound is at least a quarter of that given by optimal witnesses.
    """
    require_at_least(1, k=k)
    require_at_least(0, z=z)
    selected, center_weights = _select_separated_centers(
        points.select("point_id", "features"), k + z
    )
    n_points = center_weights.agg(F.sum("weight")).first()[0] or 0
    witnesses, lower_bound = selected.orderBy("pick_order").head(k + z + 1), 0.0
    if len(witnesses) > k + z:
        lower_bound = witnesses[-2].radius / 2
    else:
        witnesses = (
            points.orderBy("point_id").head(k + z + 1) if n_points > k + z else []
        )
    return create_local_df(
        points.sparkSession,
        [(n_points, sorted(witness.point_id for witness in witnesses), lower_bound)],
        "n_points bigint, witness_ids array<bigint>, lower_bound double",
    )
