"""Accuracy and scalability experiments for the two-round solver."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.jobs.kcenter import (
    FILE,
    parse_points,
    build_file_reports,
    run_two_round,
)
from basketcover.operators.centers.assignment import assign_nearest_center
from basketcover.operators.centers.guesses import SearchConfig
from basketcover.operators.centers.objective import farthest_points
from basketcover.operators.centers.search import SEARCH, center_rows, solve
from basketcover.operators.centers.two_round import (
    solve_coresets,
    solve_coresets_per_problem,
    share_coresets,
    with_partition_ids,
)
from basketcover.operators.skew import group_sizes
from basketcover.runtime import cluster_size, materialize, create_local_df
from basketcover.sinks.tables import VersionedTable, write_new


class Setting(NamedTuple):
    k: int
    z: int
    n_shares: int


CONFIG_COLUMNS = list(Setting._fields)


def run_parameter_sweep(
    points: DataFrame, configs: Sequence[Setting], path: str
) -> DataFrame:
    """Solve one point set for each config and write the comparison to a new ``path``.

    All configs share the scans of the points for coreset selection, weights and objectives.
    """
    require_at_least(1, settings=len(configs))
    for k, z, n_shares in configs:
        require_at_least(1, k=k, n_shares=n_shares)
        require_at_least(0, z=z)
    configs = sorted(set(configs))
    coresets = materialize(_build_coresets_per_config(points, configs))
    config_array = F.expr(
        f"array({', '.join('array({}, {}, {})'.format(*c) for c in configs)})"
    )
    indexed_coresets = coresets.withColumn(
        SEARCH, F.array_position(config_array, F.array(*CONFIG_COLUMNS))
    )
    problems = {
        search_id: (k, z) for search_id, (k, z, _) in enumerate(configs, start=1)
    }
    solutions = materialize(
        solve_coresets_per_problem(indexed_coresets, problems, CONFIG_COLUMNS)
    )
    max_rank = max(config.z for config in configs) + 1
    objectives = (
        farthest_points(points, center_rows(solutions), max_rank, per=CONFIG_COLUMNS)
        .filter("rank = z + 1")
        .selectExpr(*CONFIG_COLUMNS, "distance AS objective")
    )
    comparison = (
        coresets.groupBy(*CONFIG_COLUMNS)
        .agg(F.sum("weight").alias("n_points"), F.count("*").alias("coreset_size"))
        .join(
            solutions.selectExpr(*CONFIG_COLUMNS, "centers.point_id AS center_ids"),
            CONFIG_COLUMNS,
        )
        .join(objectives, CONFIG_COLUMNS, "left")
    )
    return write_new(comparison, path)


def _build_coresets_per_config(
    points: DataFrame, configs: Sequence[Setting]
) -> DataFrame:
    """Build the weighted coresets for each config.

    A smaller coreset is a prefix of a larger one, so each partitioning is traversed only once.
    """
    partition_keys = ["n_shares", "share_no"]
    share_counts = sorted({config.n_shares for config in configs})
    replicated = points.select(
        "point_id", "features", F.explode(F.lit(share_counts)).alias("n_shares")
    )
    max_coreset_size = max(config.k + config.z + 1 for config in configs)
    config_structs = ", ".join(
        f"struct({k} AS k, {z} AS z, {n} AS split)" for k, z, n in configs
    )
    coreset_points = materialize(
        share_coresets(replicated, max_coreset_size, F.col("n_shares"), ["n_shares"])
        .selectExpr(
            *partition_keys,
            "pick_order",
            "point_id",
            "features",
            f"inline(array({config_structs}))",
        )
        .filter("split = n_shares AND pick_order <= k + z + 1")
    )
    centers = coreset_points.withColumnRenamed("pick_order", "center_id")
    assignments = assign_nearest_center(
        with_partition_ids(replicated, F.col("n_shares")),
        centers,
        partition_keys,
        per=["k", "z"],
    )
    join_keys = [*CONFIG_COLUMNS, "share_no", "pick_order"]
    weights = group_sizes(
        assignments.withColumnRenamed("center_id", "pick_order"), join_keys, "weight"
    )
    return coreset_points.join(weights, join_keys)


def compare_solvers(lines: DataFrame, k: int, z: int, n_shares: int) -> DataFrame:
    """Compare the objectives of the two-round (coreset) and plain (all points) solvers per file.

    ``objective_ratio`` is above 1 when the plain solver does better, and null if only the plain
    objective is 0.
    """
    require_at_least(1, n_shares=n_shares)
    search_config = SearchConfig(k, z)
    points = parse_points(lines)
    coresets = materialize(share_coresets(points, search_config.prefix, n_shares, FILE))
    plain = build_file_reports(
        points, materialize(solve(points, search_config, FILE)), z
    )
    two_round = build_file_reports(
        points, materialize(solve_coresets(coresets, k, z, FILE)), z
    )
    ratio = F.when(F.expr("two_round_objective = plain_objective"), 1.0).otherwise(
        F.try_divide("two_round_objective", "plain_objective")
    )
    return (
        plain.selectExpr(*FILE, "n_points", "dimension", "objective AS plain_objective")
        .join(two_round.selectExpr(*FILE, "objective AS two_round_objective"), FILE)
        .withColumn("objective_ratio", ratio)
        .join(group_sizes(coresets, FILE, "coreset_size"), FILE)
    )


PHASES = ("reading", "coresets", "covering", "objective")
TIMINGS_SCHEMA = (
    "executors int, cores int, k int, z int, n_shares int, n_points long, worst_objective double, "
    + ", ".join(f"{phase}_seconds double" for phase in (*PHASES, "total"))
)


def run_scaling_benchmark(
    lines: DataFrame, k: int, z: int, share_counts: Sequence[int], folder: str
) -> DataFrame:
    """Time the two-round job for each partition count and append to the table in ``folder``.

    Each row records the session's actual executor and core counts, so the table can collect runs
    from different cluster sizes. Returns the full table, with ``speedup`` relative to the run on
    the fewest cores for the same ``n_points``, ``k``, ``z`` and ``n_shares``. An untimed warm-up
    run keeps startup overhead out of the timings.
    """
    require_at_least(1, share_counts=min(share_counts, default=0))
    spark, rows = lines.sparkSession, []
    run_two_round(lines, k, z, min(share_counts))
    for n_shares in sorted(set(share_counts)):
        reports, _, seconds = run_two_round(lines, k, z, n_shares)
        summary = reports.agg(
            F.zeroifnull(F.sum("n_points")), F.max("objective")
        ).first()
        durations = [seconds[phase] for phase in PHASES]
        rows.append(
            (*cluster_size(spark), k, z, n_shares, *summary, *durations, sum(durations))
        )
    table = VersionedTable(spark, folder, TIMINGS_SCHEMA)
    table.write(table.next_version(), create_local_df(spark, rows, TIMINGS_SCHEMA))
    workload_window = Window.partitionBy("n_points", "k", "z", "n_shares").orderBy(
        "cores", "study_no"
    )
    return (
        table.read_versions(table.versions())
        .withColumnRenamed("version", "study_no")
        .withColumn(
            "speedup",
            F.first("total_seconds").over(workload_window) / F.col("total_seconds"),
        )
    )
