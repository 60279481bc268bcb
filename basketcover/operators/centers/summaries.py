"""Compact weighted summaries of large point sets, built by tree reduction.

A summary row has ``point_id``, ``features``, the total ``weight`` of the points it represents and
``reach``, an upper bound on their distance from it. Summaries are mergeable, so batches are reduced
map-side and only their representatives are shuffled. The choice of representatives therefore
depends on input partitioning, but the bounds derived from them hold for any partitioning.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.functions.matrices import as_matrix, traverse_farthest_first
from basketcover.limits import TASK_ROWS
from basketcover.operators.batches import (
    Columns,
    to_column_dict,
    column_ddl,
    map_batches,
    map_groups,
)
from basketcover.operators.skew import GroupSlicer
from basketcover.operators.spatial.locations import with_unit_weights
from basketcover.runtime import materialize

SUMMARY_COLUMNS = ["point_id", "features", "weight", "reach"]

# Takes the weights and returns a function that selects the next representative from the distances.
SelectionRule = Callable[[np.ndarray], Callable[[np.ndarray], int]]


def reduce_summary(
    summary: pa.Table, size: int, rule: SelectionRule | None = None
) -> pa.Table:
    """Reduce locally to at most ``size`` rows in selection order, aggregating weight and reach."""
    summary = summary.sort_by("point_id")
    weights = summary["weight"].to_numpy()
    traversal = traverse_farthest_first(
        as_matrix(summary["features"]), size, choose=rule and rule(weights)
    )
    selected = to_column_dict(
        summary.select(["point_id", "features"]).take(traversal.picks)
    )
    reach = traversal.totals(
        summary["reach"].to_numpy() + traversal.distance, np.maximum
    )
    return pa.table({**selected, "weight": traversal.totals(weights), "reach": reach})


def summarize(
    points: DataFrame,
    size: int,
    by: Sequence[str] = (),
    rule: SelectionRule | None = None,
) -> DataFrame:
    """Reduce batches and then slices to ``size`` rows each, until every group fits in one task.

    ``points`` may itself be a summary.
    """
    max_rows = max(TASK_ROWS.of(points), 4 * size)
    reach = F.col("reach") if "reach" in points.columns else F.lit(0.0)
    summary = (
        with_unit_weights(points)
        .withColumn("reach", reach)
        .select(*by, *SUMMARY_COLUMNS)
    )
    columns = column_ddl(summary, SUMMARY_COLUMNS)

    def reduce_batch(batch: pa.Table) -> Iterator[Columns]:
        yield to_column_dict(reduce_summary(batch, size, rule))

    summary = materialize(map_batches(summary, reduce_batch, columns, by))
    while (slicer := GroupSlicer(summary, by, max_rows)).needed:
        sliced = slicer.deal(summary, "point_id", "_slice")
        summary = materialize(
            map_groups(sliced, reduce_batch, columns, [*by, "_slice"]).drop("_slice")
        )
    return summary


def representatives(
    points: DataFrame,
    size: int,
    by: Sequence[str] = (),
    rule: SelectionRule | None = None,
) -> DataFrame:
    """Return a summary of at most ``size`` rows per group."""
    summary = summarize(points, size, by, rule)

    def reduce_group(group: pa.Table) -> Iterator[Columns]:
        yield to_column_dict(reduce_summary(group, size, rule))

    return materialize(
        map_groups(summary, reduce_group, column_ddl(summary, SUMMARY_COLUMNS), by)
    )
