"""Weighted k-center with outliers: run greedy covering, doubling the radius until it succeeds.

A radius guess succeeds when the uncovered weight is at most z. Groups that fit in a single task
are solved in parallel. Larger groups use ``tiled_search``, which distributes each covering across
the cluster and produces the same result.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.functions.coverings import MAX_DENSE_POINTS, build_point_index
from basketcover.functions.matrices import (
    LONGEST,
    SAFETY_FACTOR,
    as_matrix,
    take,
    traverse_farthest_first,
)
from basketcover.limits import SEARCH_ROWS
from basketcover.operators.batches import Columns, map_groups
from basketcover.operators.centers.guesses import (
    GUESS_COLUMNS,
    SearchConfig,
    ball_factors,
)
from basketcover.operators.centers.tiled_search import search_in_tiles
from basketcover.operators.skew import GroupSlicer
from basketcover.operators.spatial.locations import with_unit_weights
from basketcover.runtime import create_local_df

SEARCH = "search_no"
SOLUTION_NAMES = {"radius": "final_radius", "guess_no": "guesses"}


def radius_guesses(
    points: DataFrame, config: SearchConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Return every guess per group with its ``radius``, ``uncovered_weight`` and ``centers``.

    Only a group's last guess succeeds. Groups may differ in dimension.
    """
    return _search(
        points.withColumn(SEARCH, F.lit(0)), {0: config}, by, "point_id", True
    )


def solve(
    points: DataFrame,
    config: SearchConfig,
    by: Sequence[str] = (),
    order: str = "point_id",
) -> DataFrame:
    """Return ``initial_radius``, ``final_radius``, ``guesses`` and the final ``centers`` per group.

    ``order`` names a unique column used to sort the points and break ties.
    """
    return solve_each(points.withColumn(SEARCH, F.lit(0)), {0: config}, by, order)


def solve_each(
    points: DataFrame,
    searches: Mapping[int, SearchConfig],
    by: Sequence[str],
    order: str = "point_id",
) -> DataFrame:
    """Run ``solve`` with a per-group config, looked up in ``searches`` by ``search_no``."""
    final_guesses = _search(points, searches, by, order, every_guess=False)
    return final_guesses.withColumnsRenamed(SOLUTION_NAMES)


def solve_in_tiles(points: DataFrame, config: SearchConfig) -> DataFrame:
    """Solve the whole DataFrame as one group, using the distributed search regardless of size."""
    search_input = _prepare_search_input(points, [], "point_id")
    if search_input.isEmpty():
        guesses = create_local_df(points.sparkSession, [], ", ".join(GUESS_COLUMNS))
    else:
        guesses = search_in_tiles(search_input, config, [], every_guess=False)
    return guesses.filter(F.col("uncovered_weight") <= config.z).withColumnsRenamed(
        SOLUTION_NAMES
    )


def center_rows(solutions: DataFrame) -> DataFrame:
    """Explode centers into ``center_order``, ``center_id``, ``features`` and ``covered_weight``."""
    passthrough_columns = solutions.drop("centers").columns
    return solutions.selectExpr(
        *passthrough_columns, "posexplode(centers) AS (place, center)"
    ).selectExpr(
        *passthrough_columns,
        "place + 1 AS center_order",
        "center.point_id AS center_id",
        "center.features",
        "center.covered_weight",
    )


def _prepare_search_input(
    points: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    return with_unit_weights(points).selectExpr(
        *keys, f"bigint({order}) AS position", "point_id", "features", "weight"
    )


def _search(
    points: DataFrame,
    searches: Mapping[int, SearchConfig],
    by: Sequence[str],
    order: str,
    every_guess: bool,
) -> DataFrame:
    search_input = _prepare_search_input(points, [*by, SEARCH], order)
    slicer = GroupSlicer(search_input, by, SEARCH_ROWS.of(search_input))
    search_fn = partial(_search_group, searches, every_guess)
    guesses = map_groups(
        slicer.small_groups(search_input), search_fn, GUESS_COLUMNS, by
    )
    for search_no, config in searches.items() if slicer.needed else ():
        large_groups = slicer.large_groups(search_input).filter(
            F.col(SEARCH) == search_no
        )
        if len(searches) == 1 or not large_groups.isEmpty():
            tiled_guesses = search_in_tiles(large_groups, config, by, every_guess)
            output_filter = F.lit(every_guess) | (F.col("uncovered_weight") <= config.z)
            guesses = guesses.unionByName(tiled_guesses.filter(output_filter))
    return guesses


def _search_group(
    searches: Mapping[int, SearchConfig], every_guess: bool, group: pa.Table
) -> Iterator[Columns]:
    group, config = group.sort_by("position"), searches[group[SEARCH][0].as_py()]
    points = as_matrix(group["features"])
    weights = group["weight"].to_numpy()
    ids = group["point_id"].to_numpy()
    point_index = build_point_index(points, weights)
    min_distance, has_duplicates = build_point_index(
        points[: config.prefix], weights[: config.prefix]
    ).closest_pair()
    starts_at_zero = config.first_guess.is_zero(
        has_duplicates, len(points) < config.prefix
    )
    radii = [0.0 if starts_at_zero else min_distance / 2]
    uncovered_weights = []
    centers = []
    small_factor, large_factor = ball_factors(config.alpha)
    spacing = 0.0
    if not every_guess and np.count_nonzero(weights) > max(
        MAX_DENSE_POINTS, config.prefix
    ):
        spacing = traverse_farthest_first(
            take(points, np.flatnonzero(weights)), config.prefix - 1
        ).radii[-1]
    while True:
        # A radius is infeasible if no large ball can cover two of k + z + 1 well-separated points.
        ball_radii = small_factor * radii[-1], large_factor * radii[-1]
        is_infeasible = 2 * ball_radii[1] * SAFETY_FACTOR < min(spacing, LONGEST)
        center_indices, covered_weights = (
            ([], []) if is_infeasible else point_index.cover(config.k, *ball_radii)
        )
        uncovered_weights.append(int(weights.sum()) - sum(covered_weights))
        centers.append(
            list(
                zip(
                    ids[center_indices].tolist(),
                    points[center_indices].tolist(),
                    covered_weights,
                    strict=True,
                )
            )
        )
        if uncovered_weights[-1] <= config.z:
            break
        radii.append(2 * radii[-1] or point_index.closest_pair()[0] / 2)
    trace = {
        "guess_no": range(1, len(radii) + 1),
        "initial_radius": radii[:1] * len(radii),
        "radius": radii,
        "uncovered_weight": uncovered_weights,
        "centers": centers,
    }
    yield (
        trace if every_guess else {name: values[-1:] for name, values in trace.items()}
    )
