"""Exact farthest-first traversal (Gonzalez 1985) for groups of any size.

The traversal starts at the lowest ``point_id`` and repeatedly picks the point farthest from its
nearest pick. A naive implementation scans the data once per pick. This one traverses a small
candidate pool and verifies all steps in a single scan, adding points near or beyond a step's radius
to the pool. Once a scan leaves the traversal unchanged, it matches that of the full dataset. Every
scan confirms at least one more pick, and convergence usually takes only a few scans.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.functions.matrices import (
    as_matrix,
    pairwise_distances,
    top_k_indices,
    traverse_farthest_first,
)
from basketcover.functions.sizes import row_size_sql
from basketcover.limits import SHARE_BYTES
from basketcover.operators.batches import (
    Columns,
    to_column_dict,
    column_ddl,
    map_batches_with_side_input,
    map_groups,
)
from basketcover.operators.centers.assignment import assign_nearest_center
from basketcover.operators.centers.summaries import summarize
from basketcover.operators.ranking import top_rows
from basketcover.operators.skew import GroupSlicer
from basketcover.operators.spatial.locations import with_unit_weights
from basketcover.runtime import materialize

POINT_COLUMNS = ["point_id", "features"]

# Each scan adds up to this many candidates per step, from beyond this fraction of its radius.
CANDIDATES_PER_STEP = 16
CANDIDATE_DISTANCE_RATIO = 0.9


def traversal_slices(
    points: DataFrame, by: Sequence[str], least_rows: int = 1
) -> GroupSlicer:
    """Build a slicer for the per-task byte limit that always allows ``least_rows`` per slice."""
    max_bytes = SHARE_BYTES.of(points)
    row_cost = F.least(
        F.expr(row_size_sql(points.select(*POINT_COLUMNS))),
        F.lit(max_bytes / least_rows),
    )
    return GroupSlicer(points, by, max_bytes, row_cost)


def traverse_in_tasks(
    points: DataFrame, size: int, by: Sequence[str] = (), tolerance: float = 0.0
) -> DataFrame:
    """Run farthest-first traversal on weighted groups that are known to fit in one task each."""

    def traverse_group(group: pa.Table) -> Iterator[Columns]:
        group = group.sort_by("point_id")
        traversal = traverse_farthest_first(
            as_matrix(group["features"]), size, tolerance
        )
        yield {
            **to_column_dict(group.take(traversal.picks)),
            "pick_order": range(1, len(traversal.picks) + 1),
            "radius": traversal.radii,
            "weight": traversal.totals(group["weight"].to_numpy()),
        }

    columns = [
        "pick_order int",
        *column_ddl(points, POINT_COLUMNS),
        "radius double",
        "weight bigint",
    ]
    return map_groups(
        points.select(*by, *POINT_COLUMNS, "weight"), traverse_group, columns, by
    )


def farthest_first(
    points: DataFrame, size: int, by: Sequence[str] = (), tolerance: float = 0.0
) -> DataFrame:
    """Select up to ``size`` points per group, stopping early once every location is covered.

    Each row has ``pick_order``, ``point_id``, ``features``, the covering ``radius`` of the picks so
    far, and the total ``weight`` of the points nearest to it. Distances within ``tolerance`` are
    treated as ties, resolved in favour of the lower id and the earlier pick.
    """
    require_at_least(1, size=size)
    points = with_unit_weights(points)
    slicer = traversal_slices(points, by)
    picks = traverse_in_tasks(slicer.small_groups(points), size, by, tolerance)
    if not slicer.needed:
        return picks
    large_groups = slicer.large_groups(points)
    *_, confirmed_picks = confirm_picks(large_groups, size, by, tolerance)
    centers = confirmed_picks.withColumnRenamed("pick_order", "center_id")
    weights = (
        assign_nearest_center(
            large_groups, centers, by, keep=["weight"], tolerance=tolerance
        )
        .groupBy(*by, F.col("center_id").alias("pick_order"))
        .agg(F.sum("weight").alias("weight"))
    )
    return picks.unionByName(confirmed_picks.join(weights, [*by, "pick_order"]))


def confirm_picks(
    points: DataFrame,
    size: int,
    by: Sequence[str] = (),
    tolerance: float = 0.0,
    known: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the picks with final order and radius after each scan; the last result is complete.

    ``known`` picks from an earlier run seed the candidate pool, so the first scan reconfirms them.
    """
    pool = summarize(points, size + 1, by).select(*by, *POINT_COLUMNS)
    if known is not None:
        pool = pool.unionByName(known.select(*pool.columns))
    pool = pool.withColumn("pick_order", F.lit(None).cast("int"))
    point_columns = column_ddl(points, POINT_COLUMNS)
    state_columns = [
        "pick_order int",
        "radius double",
        "confirmed boolean",
        "settled boolean",
    ]
    traverse_pool = partial(_traverse_candidate_pool, size, tolerance)
    pool = materialize(
        map_groups(pool, traverse_pool, [*point_columns, *state_columns], by)
    )
    while True:
        candidates = map_batches_with_side_input(
            points.select(*by, *POINT_COLUMNS),
            pool.filter("pick_order IS NOT NULL AND NOT settled"),
            partial(_find_farthest_candidates, tolerance),
            [*point_columns, "step int", "distance double"],
            by,
        )
        top_candidates = top_rows(
            candidates,
            [F.desc("distance"), "point_id"],
            CANDIDATES_PER_STEP,
            [*by, "step"],
        )
        expanded_pool = pool.unionByName(
            top_candidates.select(*by, *POINT_COLUMNS), allowMissingColumns=True
        )
        pool = materialize(
            map_groups(
                expanded_pool, traverse_pool, [*point_columns, *state_columns], by
            )
        )
        yield pool.filter("confirmed").select(
            *by, "pick_order", *POINT_COLUMNS, "radius"
        )
        if pool.filter("NOT settled").isEmpty():
            return


def _traverse_candidate_pool(
    size: int, tolerance: float, pool: pa.Table
) -> Iterator[Columns]:
    """Traverse the pool and confirm the longest prefix of picks matching the previous order."""
    pool = pool.sort_by([("point_id", "ascending"), ("pick_order", "ascending")])
    pool = pool.take(np.unique(pool["point_id"].to_numpy(), return_index=True)[1])
    traversal = traverse_farthest_first(as_matrix(pool["features"]), size, tolerance)
    order = np.zeros(pool.num_rows, np.int32)
    radius = np.zeros(pool.num_rows)
    order[traversal.picks], radius[traversal.picks] = (
        np.arange(len(traversal.picks)) + 1,
        traversal.radii,
    )
    is_unchanged = (pool["pick_order"].fill_null(0).to_numpy() == order)[
        traversal.picks
    ]
    yield {
        **to_column_dict(pool),
        "pick_order": pa.array(order, mask=order == 0),
        "radius": radius,
        "confirmed": (order > 0) & (order <= is_unchanged.cumprod().sum()),
        "settled": np.full(pool.num_rows, is_unchanged.all()),
    }


def _find_farthest_candidates(
    tolerance: float, batch: pa.Table, picks: pa.Table
) -> Iterator[Columns]:
    """For each traversal step, find the points in the batch farthest from the picks so far."""
    batch = batch.sort_by("point_id")
    picks = picks.sort_by("pick_order")
    points = as_matrix(batch["features"])
    min_distances = np.full(batch.num_rows, np.inf)
    candidate_indices, candidate_scores = [], []
    for pick, radius in zip(
        as_matrix(picks["features"]), picks["radius"].to_numpy(), strict=True
    ):
        np.minimum(
            min_distances, pairwise_distances(pick[None], points)[0], out=min_distances
        )
        scores = min_distances
        if tolerance:
            scores = np.where(
                abs(min_distances - radius) <= tolerance, radius, min_distances
            )
        candidate_indices.append(
            top_k_indices(
                scores, CANDIDATES_PER_STEP, at_least=CANDIDATE_DISTANCE_RATIO * radius
            )
        )
        candidate_scores.append(scores[candidate_indices[-1]])
    yield {
        **to_column_dict(batch.take(np.concatenate(candidate_indices))),
        "step": np.repeat(
            picks["pick_order"].to_numpy(),
            [len(indices) for indices in candidate_indices],
        ),
        "distance": np.concatenate(candidate_scores),
    }
