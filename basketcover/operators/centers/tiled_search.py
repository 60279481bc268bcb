"""Distributed radius search for groups whose distance matrix does not fit in one task.

Radius guesses are independent, so they are evaluated in batches, as separate groups of the
distributed greedy covering. Guesses known to be infeasible can be skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcover.functions.matrices import LONGEST, SAFETY_FACTOR, SHORTEST
from basketcover.limits import MATRIX_ROWS
from basketcover.operators.centers.greedy import cover_greedily
from basketcover.operators.centers.guesses import SearchConfig, ball_factors
from basketcover.operators.centers.summaries import summarize
from basketcover.operators.centers.traversal import traverse_in_tasks
from basketcover.operators.ranking import top_rows
from basketcover.operators.skew import join_lookup
from basketcover.operators.spatial.locations import distinct_locations
from basketcover.operators.spatial.neighbours import nearest_locations
from basketcover.operators.spatial.tiling import Tiling
from basketcover.runtime import materialize, union_all

# Guesses per batch for a full trace, and for a search that starts near the final radius.
TRACE_BATCH_SIZE = 12
SEARCH_BATCH_SIZE = 4


def search_in_tiles(
    search_input: DataFrame, config: SearchConfig, by: Sequence[str], every_guess: bool
) -> DataFrame:
    """Return each group's guesses up to the first success; ``every_guess`` disables pruning."""
    # Zero-pad all groups to the same dimension, which preserves distances. Use positions as ids.
    dimension = search_input.agg(F.max(F.size("features"))).first()[0]
    keys = [*by, "own_dimension"]
    points = search_input.selectExpr(
        *by,
        "size(features) AS own_dimension",
        "position AS point_id",
        "point_id AS own_id",
        f"concat(features, array_repeat(0D, {dimension} - size(features))) AS features",
        "weight",
    )
    original_id = F.min_by("own_id", "point_id").alias("own_id")
    locations = materialize(distinct_locations(points, dimension, keys, [original_id]))
    pending = _build_radius_schedules(points, locations, config, dimension, keys)
    batch_size, traces = TRACE_BATCH_SIZE, []
    if not every_guess and config.prefix <= MATRIX_ROWS.of(points):
        pending = _skip_infeasible_radii(pending, locations, config, keys)
        batch_size = SEARCH_BATCH_SIZE
    while not pending.isEmpty():
        guesses = materialize(_next_guesses(pending, batch_size, keys))
        traces.append(
            materialize(_evaluate_guesses(locations, guesses, config, dimension, keys))
        )
        succeeded = traces[-1].filter(F.col("uncovered_weight") <= config.z)
        failed = pending.join(succeeded, keys, "left_anti")
        pending = materialize(
            failed.withColumn("next_guess", F.col("next_guess") + batch_size)
        )
    first_success = F.expr(f"min(IF(uncovered_weight <= {config.z}, guess_no, NULL))")
    trace = union_all(traces).withColumn(
        "last", first_success.over(Window.partitionBy(*keys))
    )
    return trace.filter("guess_no <= last").drop("last", "own_dimension")


def _half_min_distances(
    points: DataFrame, dimension: int, keys: list[str]
) -> DataFrame:
    """Compute half the minimum positive distance and the point and location counts per group."""
    tiling = Tiling(
        distinct_locations(points.drop("weight"), dimension, keys), dimension, keys
    )
    min_distances = (
        nearest_locations(tiling, 1).groupBy(*keys).agg(F.min("distance").alias("gap"))
    )
    return (
        tiling.locations.groupBy(*keys)
        .agg(F.sum("weight").alias("n_points"), F.count("*").alias("n_locations"))
        .join(min_distances, keys, "left")
        .withColumn(
            "half_gap", F.expr(f"IF(gap IS NULL, 0D, greatest(gap, {SHORTEST}D) / 2)")
        )
    )


def _build_radius_schedules(
    points: DataFrame,
    locations: DataFrame,
    config: SearchConfig,
    dimension: int,
    keys: list[str],
) -> DataFrame:
    """Find each group's first positive radius (``half_gap``) and its guess (``first_positive``)."""
    prefix_points = top_rows(points, ["point_id"], config.prefix, keys)
    has_duplicates = F.expr("n_locations < n_points")
    has_too_few_points = F.col("n_points") < config.prefix
    starts_at_zero = config.first_guess.is_zero(
        has_duplicates, has_too_few_points
    ) | F.expr("n_locations = 1")
    prefix_stats = materialize(_half_min_distances(prefix_points, dimension, keys))
    schedules = prefix_stats.filter(~starts_at_zero).selectExpr(
        *keys, "half_gap", "1 AS first_positive"
    )
    if not prefix_stats.filter(starts_at_zero).isEmpty():
        zero_start_locations = join_lookup(
            locations, prefix_stats.filter(starts_at_zero), keys, "left_semi"
        )
        zero_start_stats = _half_min_distances(zero_start_locations, dimension, keys)
        schedules = schedules.union(
            zero_start_stats.selectExpr(*keys, "half_gap", "2 AS first_positive")
        )
    return materialize(schedules.withColumn("next_guess", F.lit(1)))


def _skip_infeasible_radii(
    schedules: DataFrame, points: DataFrame, config: SearchConfig, keys: list[str]
) -> DataFrame:
    """Skip radii whose large ball cannot cover two of k + z + 1 well-separated points."""
    summary = summarize(points.filter("weight > 0"), config.prefix, keys)
    spacings = (
        traverse_in_tasks(summary, config.prefix - 1, keys)
        .groupBy(*keys)
        .agg(F.least(F.min("radius"), F.lit(LONGEST)).alias("spacing"))
    )
    diameter_factor = 2 * ball_factors(config.alpha)[1] * SAFETY_FACTOR
    doublings_sql = (
        f"greatest(ceil(log2(try_divide(spacing, half_gap * {diameter_factor}D))), 0)"
    )
    next_guess = F.expr(f"IF(spacing > 0, first_positive + int({doublings_sql}), 1)")
    return materialize(
        schedules.join(spacings, keys, "left").withColumn("next_guess", next_guess)
    )


def _next_guesses(pending: DataFrame, count: int, keys: list[str]) -> DataFrame:
    guess_numbers_sql = (
        f"explode(sequence(next_guess, next_guess + {count - 1})) AS guess_no"
    )
    return pending.selectExpr("*", guess_numbers_sql).selectExpr(
        *keys,
        "guess_no",
        "IF(first_positive = 1, half_gap, 0D) AS initial_radius",
        "IF(guess_no < first_positive, 0D, half_gap * pow(2, guess_no - first_positive)) AS guess",
    )


def _evaluate_guesses(
    points: DataFrame,
    guesses: DataFrame,
    config: SearchConfig,
    dimension: int,
    keys: list[str],
) -> DataFrame:
    trial_keys = [*keys, "guess_no", "guess"]
    trials = guesses.select(*trial_keys)
    centers = cover_greedily(
        points, config.k, F.col("guess"), dimension, config.alpha, keys, trials
    )
    center_fields_sql = "own_id AS point_id, slice(features, 1, own_dimension) AS features, covered_weight"
    sorted_centers_sql = f"sort_array(collect_list(struct(center_order, struct({center_fields_sql}) AS center)))"
    results = (
        centers.join(points.select(*keys, "point_id", "own_id"), [*keys, "point_id"])
        .groupBy(*trial_keys)
        .agg(
            F.expr("min(uncovered_weight) AS uncovered"),
            F.expr(f"{sorted_centers_sql}.center AS centers"),
        )
    )
    # A group with zero total weight has no centers and counts as a success.
    return guesses.join(results, trial_keys, "left").selectExpr(
        *keys,
        "guess_no",
        "initial_radius",
        "guess AS radius",
        "zeroifnull(uncovered) AS uncovered_weight",
        "coalesce(centers, array()) AS centers",
    )
