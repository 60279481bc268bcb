"""Jobs that parse point files and solve k-center with z outliers for each file."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.jobs.timing import Stopwatch
from basketcover.operators.centers.guesses import SearchConfig
from basketcover.operators.centers.objective import score
from basketcover.operators.centers.search import center_rows, solve, solve_in_tiles
from basketcover.operators.centers.two_round import (
    solve_coresets,
    merged_coresets,
    share_coresets,
    find_uncertified_groups,
)
from basketcover.operators.skew import as_lookup
from basketcover.runtime import materialize
from basketcover.sources.point_text import decode_points, valid_points
from basketcover.sources.text import require_valid

logger = logging.getLogger(__name__)

FILE = ["file_name"]


class RunResult(NamedTuple):
    """Job output: one report row per file with points, the settings, and seconds per phase."""

    files: DataFrame
    settings: dict[str, int]
    seconds: dict[str, float]


def run_plain(lines: DataFrame, k: int, z: int, strict: bool = False) -> RunResult:
    """Run the radius search on all points of each file.

    This is more accurate but slower than ``run_two_round``.
    """
    search_config = SearchConfig(k, z)
    stopwatch = Stopwatch("plain k-center")
    with stopwatch.phase("reading"):
        points = parse_points(lines, strict)
    with stopwatch.phase("solving"):
        solutions = materialize(solve(points, search_config, FILE))
    with stopwatch.phase("objective"):
        reports = build_file_reports(points, solutions, z)
    return RunResult(reports, {"k": k, "z": z}, stopwatch.seconds)


def run_two_round(
    lines: DataFrame, k: int, z: int, n_shares: int, strict: bool = False
) -> RunResult:
    """Split each file into ``n_shares`` partitions and run the radius search on their coresets."""
    require_at_least(1, k=k, n_shares=n_shares)
    require_at_least(0, z=z)
    stopwatch = Stopwatch("two-round k-center")
    with stopwatch.phase("reading"):
        points = parse_points(lines, strict)
    reports = solve_in_two_rounds(points, k, z, n_shares, stopwatch)
    return RunResult(reports, {"k": k, "z": z, "n_shares": n_shares}, stopwatch.seconds)


def solve_in_two_rounds(
    points: DataFrame, k: int, z: int, n_shares: int, stopwatch: Stopwatch
) -> DataFrame:
    """Return one report row per file in ``points``, with an objective within 24 times the optimum.

    If the single-pass coresets of very large partitions cannot certify this bound, the file is
    solved again with exact coresets.
    """
    with stopwatch.phase("coresets"):
        coresets = materialize(merged_coresets(points, k + z + 1, n_shares, FILE))
    with stopwatch.phase("covering"):
        solutions = materialize(solve_coresets(coresets, k, z, FILE))
    with stopwatch.phase("objective"):
        reports = build_file_reports(points, solutions, z)
        if (
            uncertified := as_lookup(find_uncertified_groups(coresets, reports, FILE))
        ) is not None:
            points = points.join(uncertified, FILE, "left_semi")
            exact_coresets = materialize(
                share_coresets(points, k + z + 1, n_shares, FILE)
            )
            recomputed = build_file_reports(
                points, materialize(solve_coresets(exact_coresets, k, z, FILE)), z
            )
            reports = reports.join(uncertified, FILE, "left_anti").unionByName(
                recomputed
            )
    return reports


def solve_point_set(points: DataFrame, k: int, z: int) -> DataFrame:
    """Run the exact radius search on one point set; return a row per center with run metrics."""
    stopwatch = Stopwatch("k-center on one set")
    with stopwatch.phase("solving"):
        centers = materialize(center_rows(solve_in_tiles(points, SearchConfig(k, z))))
    n_points, objective = (
        score(points, centers, z).select("n_points", "objective").first()
    )
    stat_columns = ["initial_radius", "final_radius", "guesses"]
    search_stats = centers.select(*stat_columns).first()
    logger.info(
        "n=%s k=%d z=%d %s objective=%s", n_points or 0, k, z, search_stats, objective
    )
    return centers.select(
        "center_order",
        F.col("center_id").alias("point_id"),
        "covered_weight",
        F.lit(n_points).cast("bigint").alias("n_points"),
        *stat_columns,
        F.lit(objective).cast("double").alias("objective"),
    )


def parse_points(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse numbered lines into materialized points. Skip invalid lines, or raise if ``strict``."""
    decoded = decode_points(lines, keep_lines=strict)
    if strict:
        require_valid(decoded)
    return materialize(valid_points(decoded))


def build_file_reports(points: DataFrame, solutions: DataFrame, z: int) -> DataFrame:
    """Return each file's solution with its objective evaluated over all of the file's points."""
    scores = score(points, center_rows(solutions), z, FILE)
    return materialize(
        solutions.join(scores, FILE).selectExpr(
            *FILE,
            "n_points",
            "size(center_features[0]) AS dimension",
            "initial_radius",
            "final_radius",
            "guesses",
            "size(center_ids) AS n_centers",
            "center_ids",
            "center_features",
            "objective",
        )
    )
