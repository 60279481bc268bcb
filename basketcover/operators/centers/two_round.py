"""Two-round k-center with outliers (Ceccarello, Pietracaprina and Pucci 2019).

Round one reduces each logical partition to a weighted coreset of k + z + 1 points. Round two runs
the radius search on the union of the coresets, with ball radii enlarged to allow for coreset error.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcover.functions.matrices import as_matrix, traverse_farthest_first
from basketcover.operators.batches import (
    Columns,
    to_column_dict,
    column_ddl,
    map_groups,
)
from basketcover.operators.centers.guesses import (
    InitialRadiusStrategy,
    SearchConfig,
    ball_factors,
)
from basketcover.operators.centers.search import SEARCH, solve_each
from basketcover.operators.centers.traversal import farthest_first, traversal_slices
from basketcover.operators.spatial.locations import with_unit_weights
from basketcover.runtime import materialize

# Maximum distance from a point to its coreset representative, as a multiple of the optimal radius.
CORESET_ALPHA = 2

# Approximation ratio: the objective is at most this many times the optimum.
GUARANTEE = 24


def with_partition_ids(points: DataFrame, n_shares: int | Column) -> DataFrame:
    """Add ``share_no``, derived from the point id to be deterministic across clusters and runs."""
    return points.withColumn(
        "share_no", F.pmod("point_id", F.lit(n_shares)).cast("int")
    )


def share_coresets(
    points: DataFrame, size: int, n_shares: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Select ``size`` farthest-first points per partition, weighted by the points nearest to them.

    The coreset is exact even when a partition is too large for one task.
    """
    return farthest_first(
        with_partition_ids(points, n_shares), size, [*by, "share_no"]
    ).drop("radius")


def merged_coresets(
    points: DataFrame, size: int, n_shares: int, by: Sequence[str] = ()
) -> DataFrame:
    """Build coresets like ``share_coresets``, in a single pass regardless of partition size.

    Each partition is split by id into task-sized slices, whose coresets are merged and reduced
    until one remains. A single-slice partition therefore gets its exact coreset. Rows also have
    ``reach``, an upper bound on the distance to the points they represent, and ``spacing``, a lower
    bound on the pairwise distances among some ``size + 1`` points of the partition.
    """
    keys = [*by, "share_no"]
    value_columns = ["point_id", "features", "weight", "reach", "spacing"]
    coresets = with_unit_weights(with_partition_ids(points, n_shares))
    coresets = coresets.withColumns(
        {"reach": F.lit(0.0), "spacing": F.lit(0.0)}
    ).select(*keys, *value_columns)
    columns = ["pick_order int", *column_ddl(coresets, value_columns)]

    def build_coreset(group: pa.Table) -> Iterator[Columns]:
        group = group.sort_by("point_id")
        traversal = traverse_farthest_first(as_matrix(group["features"]), size)
        spacing = max(traversal.radii[-1], group["spacing"].to_numpy().max())
        yield {
            **to_column_dict(group.take(traversal.picks)),
            "pick_order": range(1, len(traversal.picks) + 1),
            "weight": traversal.totals(group["weight"].to_numpy()),
            "reach": traversal.totals(
                group["reach"].to_numpy() + traversal.distance, np.maximum
            ),
            "spacing": np.full(len(traversal.picks), spacing),
        }

    while (slicer := traversal_slices(coresets, keys, least_rows=4 * size)).needed:
        sliced = slicer.deal(coresets, "point_id", "_slice")
        coresets = materialize(
            map_groups(sliced, build_coreset, columns, [*keys, "_slice"]).drop("_slice")
        )
    return map_groups(coresets, build_coreset, columns, keys)


def find_uncertified_groups(
    coresets: DataFrame, results: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the ``merged_coresets`` groups whose ``objective`` may exceed the approximation bound.

    The lower bound on the optimum uses two facts: two of the well-separated points must share an
    optimal cluster, and the guess before ``final_radius`` would have succeeded if its balls were
    large enough to cover an optimal cluster and its representatives.
    """
    small_factor, large_factor = ball_factors(CORESET_ALPHA)
    failed_radius = F.when(F.col("guesses") > 1, F.col("final_radius") / 2)
    reach = F.col("reach")
    failed_guess_bound = F.least(
        small_factor * failed_radius - 2 * reach,
        (large_factor - small_factor) / 2 * failed_radius - reach,
    )
    lower_bound = F.greatest(
        F.col("spacing") / 2, F.col("initial_radius"), failed_guess_bound
    )
    high_reach_groups = (
        coresets.groupBy(*by)
        .agg(F.max("reach").alias("reach"), F.max("spacing").alias("spacing"))
        .filter("reach > spacing")
    )
    is_uncertified = F.col("objective") > GUARANTEE * lower_bound
    return high_reach_groups.join(results, list(by)).filter(is_uncertified).select(*by)


def solve_coresets(
    coresets: DataFrame,
    k: int,
    z: int,
    by: Sequence[str] = (),
    first_guess: InitialRadiusStrategy = InitialRadiusStrategy.LOWER_BOUND,
) -> DataFrame:
    """Solve k-center on the union of each group's coresets, sorted by partition and pick order.

    With the default ``first_guess``, the objective over all points is at most 24 times the optimum.
    """
    return solve_coresets_per_problem(
        coresets.withColumn(SEARCH, F.lit(0)), {0: (k, z)}, by, first_guess
    )


def solve_coresets_per_problem(
    coresets: DataFrame,
    problems: Mapping[int, tuple[int, int]],
    by: Sequence[str],
    first_guess: InitialRadiusStrategy = InitialRadiusStrategy.LOWER_BOUND,
) -> DataFrame:
    """Run ``solve_coresets`` with per-group k and z, looked up in ``problems`` by ``search_no``."""
    searches = {
        search_no: SearchConfig(k, z, CORESET_ALPHA, first_guess)
        for search_no, (k, z) in problems.items()
    }
    sort_key = F.expr("shiftleft(bigint(share_no), 32) + pick_order")
    return solve_each(
        coresets.withColumn("place", sort_key), searches, by, order="place"
    )
