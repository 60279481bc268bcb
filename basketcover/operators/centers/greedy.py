"""Greedy covering at a fixed radius (Charikar et al. 2001), for groups of any size.

Up to k times, the location with the most uncovered weight in its small ball, of ``1 + 2 alpha``
radii, becomes a center and covers its large ball, of ``3 + 4 alpha`` radii.

Weights are computed only for balls that could be the heaviest. A slightly wider ball around a
block's pivot gives an upper bound for all its members, which safely prunes most blocks. Each pass
selects as many top-ranked centers as possible, provided they cannot affect each other.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.functions.coverings import build_point_index
from basketcover.functions.matrices import (
    LONGEST,
    SAFETY_FACTOR,
    UNDERFLOW_MARGIN,
    as_matrix,
    triangle_upper_bound,
    pairwise_distances,
)
from basketcover.limits import MERGE_ROWS, SEARCH_ROWS, TASK_ROWS
from basketcover.operators.batches import (
    Columns,
    to_column_dict,
    column_ddl,
    map_batches_with_side_input,
    map_groups,
)
from basketcover.operators.centers.guesses import ball_factors
from basketcover.operators.ranking import top_rows
from basketcover.operators.skew import GroupSlicer, as_lookup, join_lookup
from basketcover.operators.spatial.balls import BlockWeights
from basketcover.operators.spatial.blocks import (
    MEMBER_COLUMNS,
    explode_members,
    pack_tiles,
    split_blocks,
    unpack,
)
from basketcover.operators.spatial.locations import distinct_locations
from basketcover.operators.spatial.tiling import Tiling
from basketcover.runtime import materialize, get_shuffle_partitions, union_all

# Number of top-weighted balls considered per pass, for the whole table or per group.
SHORTLIST_SIZE = 10_000
GROUP_SHORTLIST_SIZE = 1_000

# Block pivots per requested center that meet the threshold, so that a pass can select several.
PIVOTS_PER_CENTER = 2

PROGRESS_COLUMNS = ["small", "large", "n_centers"]
THRESHOLD_COLUMNS = ["bar_weight", "bar_id"]


def cover_greedily(
    points: DataFrame,
    k: int,
    radius: float | Column,
    dimension: int,
    alpha: float = 0,
    by: Sequence[str] = (),
    trials: DataFrame | None = None,
) -> DataFrame:
    """Return the centers with their ``center_order`` and their ball, covered and uncovered weights.

    Ties are broken by lowest ``point_id``. If materialized ``trials`` are given, each group is
    covered once per matching trial row. ``radius`` may be an expression over the trial columns and
    ``by``.
    """
    require_at_least(1, k=k)
    require_at_least(0, alpha=alpha)
    small_radius, large_radius = (
        F.lit(radius).cast("double") * factor for factor in ball_factors(alpha)
    )
    blocks = _build_trial_blocks(points, dimension, by, trials)
    state = blocks.withColumns(
        {"small": small_radius, "large": large_radius, "n_centers": F.lit(0)}
    )
    return _cover_blocks(state, k, dimension, by if trials is None else trials.columns)


def _block_size(df: DataFrame) -> int:
    return 2 * math.isqrt(TASK_ROWS.of(df))


def _build_trial_blocks(
    points: DataFrame, dimension: int, by: Sequence[str], trials: DataFrame | None
) -> DataFrame:
    """Replicate the blocks per trial and repartition by tile, using only the partitions needed."""
    tiling = Tiling(distinct_locations(points, dimension, by), dimension, by)
    blocks = materialize(pack_tiles(tiling, _block_size(points)))
    keys = tiling.keys
    if trials is not None:
        blocks = join_lookup(blocks, trials, by) if by else blocks.crossJoin(trials)
        keys = [*trials.columns, "tile"]
    n_locations = blocks.agg(F.sum(F.size("ids"))).first()[0] or 0
    n_partitions = min(
        n_locations // TASK_ROWS.of(points) + 1,
        get_shuffle_partitions(points.sparkSession),
    )
    n_partitions = max(n_partitions, n_locations // MERGE_ROWS.of(points))
    return materialize(
        blocks.repartition(n_partitions, *keys).sortWithinPartitions(*keys).drop("tile")
    )


def _cover_blocks(
    state: DataFrame, k: int, dimension: int, by: Sequence[str]
) -> DataFrame:
    value_columns = state.drop(*by).columns
    marked_schema = [
        *column_ddl(state, value_columns),
        "orders array<int>",
        "unmet array<bigint>",
        "emptied boolean",
    ]
    center_dfs, marked_dfs, remainder_dfs = [], [], []
    while True:
        centers = materialize(
            _select_confirmed_centers(_heaviest_balls(state, k, dimension, by), k, by)
        )
        marked = materialize(
            map_batches_with_side_input(
                state, centers, _mark_covered, marked_schema, by
            )
        )
        center_dfs.append(centers)
        marked_dfs.append(marked)
        active_blocks = marked.filter(f"n_centers < {k} AND NOT emptied")
        state = active_blocks.withColumn("weights", F.col("unmet")).select(
            *by, *value_columns
        )
        if state.filter("array_max(weights) > 0").isEmpty():
            break
        slicer = GroupSlicer(state, by, SEARCH_ROWS.of(state), cost=F.size("ids"))
        remainder_dfs.append(slicer.small_groups(state))
        if not slicer.needed:
            break
        state = slicer.large_groups(state)
    result = union_all(center_dfs).join(
        _aggregate_covered_weight(union_all(marked_dfs), by), [*by, "center_order"]
    )
    if not remainder_dfs:
        return result
    columns = column_ddl(result, result.drop(*by).columns)
    return result.union(
        map_groups(union_all(remainder_dfs), partial(_cover_remainder, k), columns, by)
    )


def _heaviest_balls(
    state: DataFrame, k: int, dimension: int, by: Sequence[str]
) -> DataFrame:
    """Return every ball that ranks at or above its group's threshold by ``ball_weight``."""
    keys = [*by, *PROGRESS_COLUMNS, *THRESHOLD_COLUMNS]
    weights = BlockWeights(state, dimension, by)
    blocks = state.selectExpr("*", "0L AS bar_weight", "point_id AS bar_id")
    blocks, n_members = _filter_candidate_blocks(blocks, weights, k, by)
    if n_members > 2 * TASK_ROWS.of(state):
        sub_blocks = materialize(
            split_blocks(blocks, math.isqrt(_block_size(state)), keys)
        )
        blocks, _ = _filter_candidate_blocks(sub_blocks, weights, k, by)
    candidates = explode_members(blocks, dimension, keys)
    radii = {"ball_weight": F.col("small")}
    balls = weights.around(
        candidates, radii, keep=["features", *PROGRESS_COLUMNS, *THRESHOLD_COLUMNS]
    )
    return balls.filter(
        _ball_sort_key("ball_weight", "point_id") <= _ball_sort_key(*THRESHOLD_COLUMNS)
    )


def _filter_candidate_blocks(
    blocks: DataFrame, weights: BlockWeights, k: int, by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the ``blocks`` in which a ball could meet the threshold, and their total member count.

    Each group's threshold is first raised to the lowest of the top-ranked balls around its pivots.
    """
    expanded_radius = F.expr("reach + small") * SAFETY_FACTOR + UNDERFLOW_MARGIN
    bounding_radius = F.when(expanded_radius < LONGEST, expanded_radius).otherwise(
        math.inf
    )
    radii = {"ball_weight": F.col("small"), "at_most": bounding_radius}
    pivots = blocks.withColumn("size", F.size("ids"))
    sort_key = _ball_sort_key("ball_weight", "point_id")
    window = Window.partitionBy(*by, "n_centers")
    top_pivot_key = F.when(F.col("rank") <= PIVOTS_PER_CENTER * k, sort_key)
    candidates = (
        weights.around(
            pivots, radii, keep=["lowest_id", "size", "n_centers", *THRESHOLD_COLUMNS]
        )
        .withColumn(
            "rank",
            F.row_number().over(window.orderBy(F.desc("ball_weight"), "point_id")),
        )
        .withColumn(
            "bar",
            F.least(
                F.max(top_pivot_key).over(window),
                F.min(_ball_sort_key(*THRESHOLD_COLUMNS)).over(window),
            ),
        )
        .filter(_ball_sort_key("at_most", "lowest_id") <= F.col("bar"))
        .selectExpr(
            *by, "point_id", "size", "-bar.lightness AS bar_weight", "bar.id AS bar_id"
        )
    )
    if (lookup := as_lookup(candidates)) is None:
        return blocks.limit(0), 0
    return (
        blocks.drop(*THRESHOLD_COLUMNS).join(lookup, [*by, "point_id"]),
        lookup.agg(F.sum("size")).first()[0],
    )


def _ball_sort_key(weight_col: str, id_col: str) -> Column:
    """Build a sort key that orders balls by descending weight, then ascending ID."""
    return F.expr(f"struct(-{weight_col} AS lightness, {id_col} AS id)")


def _select_confirmed_centers(balls: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    order = [F.desc("ball_weight"), "point_id"]
    limit = GROUP_SHORTLIST_SIZE if by else SHORTLIST_SIZE
    shortlist = top_rows(balls, order, limit, by)
    columns = [
        "center_order int",
        *column_ddl(balls, ["point_id", "features", "ball_weight"]),
    ]
    return map_groups(shortlist, partial(_select_from_shortlist, k), columns, by)


def _select_from_shortlist(k: int, shortlist: pa.Table) -> Iterator[Columns]:
    """Select balls by rank, skipping fully covered ones and stopping at a partially covered one."""
    shortlist = shortlist.sort_by("rank")
    small_radius, large_radius, n_existing = (
        shortlist[name][0].as_py() for name in PROGRESS_COLUMNS
    )
    points = as_matrix(shortlist["features"])
    center_indices = [0]
    min_distances = pairwise_distances(points[:1], points)[0]
    while n_existing + len(center_indices) < k:
        best_index = (
            min_distances * SAFETY_FACTOR > large_radius - small_radius
        ).argmax()
        if min_distances[best_index] <= (large_radius + small_radius) * SAFETY_FACTOR:
            break
        center_indices.append(best_index)
        np.minimum(
            min_distances,
            pairwise_distances(points[best_index, None], points)[0],
            out=min_distances,
        )
    center_orders = range(n_existing + 1, n_existing + len(center_indices) + 1)
    yield {
        **to_column_dict(shortlist.take(center_indices)),
        "center_order": center_orders,
    }


def _mark_covered(blocks: pa.Table, centers: pa.Table) -> Iterator[Columns]:
    """Record the first new center covering each member, and flag blocks with only empty balls."""
    centers = centers.sort_by([("center_order", "descending")])
    members = unpack(blocks)
    points = as_matrix(members["features"])
    center_orders = centers["center_order"].to_numpy()
    small_radius = blocks["small"][0].as_py()
    large_radius = blocks["large"][0].as_py()
    covered_by = np.zeros(members.num_rows, np.int32)
    is_ball_empty = np.zeros(members.num_rows, bool)
    for center_order, center in zip(
        center_orders, as_matrix(centers["features"]), strict=True
    ):
        distances = pairwise_distances(center[None], points)[0]
        covered_by[distances <= large_radius] = center_order
        is_ball_empty |= triangle_upper_bound(distances, small_radius) <= large_radius
    offsets = np.cumsum(
        [0, *pc.list_value_length(blocks["ids"]).to_numpy()], dtype=np.int32
    )
    yield {
        **to_column_dict(blocks),
        "n_centers": np.full(blocks.num_rows, center_orders[0]),
        "orders": pa.ListArray.from_arrays(
            offsets, pa.array(covered_by, mask=covered_by == 0)
        ),
        "unmet": pa.ListArray.from_arrays(
            offsets, np.where(covered_by, 0, members["weight"].to_numpy())
        ),
        "emptied": np.logical_and.reduceat(is_ball_empty, offsets[:-1]),
    }


def _aggregate_covered_weight(marked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the covered and remaining weight for each new center; a pass has at most k + 1 rows."""
    window = Window.partitionBy(*by, "n_centers").orderBy(
        F.asc_nulls_last("center_order")
    )
    remaining_weight = F.sum("covered_weight").over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    explode_expr = "inline(arrays_zip(orders, weights)) AS (center_order, weight)"
    return (
        marked.selectExpr(*by, "n_centers", explode_expr)
        .groupBy(*by, "n_centers", "center_order")
        .agg(F.sum("weight").alias("covered_weight"))
        .withColumn("uncovered_weight", F.zeroifnull(remaining_weight))
        .drop("n_centers")
    )


def _cover_remainder(k: int, blocks: pa.Table) -> Iterator[Columns]:
    """Select the remaining centers for a group that now fits in a single task."""
    remainder = unpack(blocks).sort_by("point_id")
    small_radius, large_radius, n_existing = (
        blocks[name][0].as_py() for name in PROGRESS_COLUMNS
    )
    points = as_matrix(remainder["features"])
    remaining_weights = remainder["weight"].to_numpy().copy()
    center_indices, covered_weights = build_point_index(
        points, remaining_weights
    ).cover(k - n_existing, small_radius, large_radius)
    ball_weights, uncovered_weights = [], []
    for index in center_indices:
        distances = pairwise_distances(points[index, None], points)[0]
        ball_weights.append(int(remaining_weights[distances <= small_radius].sum()))
        remaining_weights[distances <= large_radius] = 0
        uncovered_weights.append(int(remaining_weights.sum()))
    yield {
        **to_column_dict(remainder.take(np.array(center_indices, np.int64))),
        "center_order": range(n_existing + 1, n_existing + len(center_indices) + 1),
        "ball_weight": ball_weights,
        "covered_weight": covered_weights,
        "uncovered_weight": uncovered_weights,
    }
