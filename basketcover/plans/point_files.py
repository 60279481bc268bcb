"""Plans that process point files: loading, validation, k-center solvers and benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from basketcover.jobs.experiments import compare_solvers, run_scaling_benchmark
from basketcover.jobs.kcenter import run_plain, run_two_round
from basketcover.jobs.loading import load_points
from basketcover.runtime import scratch_path
from basketcover.sources.point_text import decode_points, describe_files
from basketcover.sources.tables import read_table
from basketcover.sources.text import split_files_into_lines

WITH_POINT_TEXT = r"""
WITH numbers AS (
    SELECT *, [
        try_cast(regexp_extract(f, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
        FOR f IN string_split(line, ',')] AS features
    FROM point_text),
checked AS (
    SELECT *, list_bool_and([coalesce(isfinite(x), false) FOR x IN features]) AS is_numeric
    FROM numbers),
decoded AS (
    SELECT *, (arg_min(len(features), line_id) FILTER (is_numeric) OVER file)::INTEGER AS dimension,
        is_numeric AND len(features) = dimension AS is_point
    FROM checked WINDOW file AS (PARTITION BY file_name))"""


def point_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the large point files into a table of numbered vectors, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "point_text")
    return load_points(lines, scratch_path(spark, "points")).loaded


POINT_TEXT_LOAD_SQL = f"""{WITH_POINT_TEXT}
SELECT line_id, file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS point_no,
    features, 1::BIGINT AS weight
FROM decoded WHERE is_point
"""


def point_text_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each large point file.

    Reports the dimension, invalid line counts by type, distinct location count and bounding box.
    """
    return describe_files(
        decode_points(read_table(spark, data_dir, "point_text"), False)
    )


POINT_TEXT_VALIDATION_SQL = f"""{WITH_POINT_TEXT},
axes AS (
    SELECT file_name, axis, min(x) AS low, max(x) AS high
    FROM (SELECT *, unnest(features) AS x, generate_subscripts(features, 1) AS axis FROM decoded)
    WHERE is_point GROUP BY ALL)
FROM (
    SELECT file_name, dimension, count(*) AS n_lines,
        count(*) FILTER (trim(line, ' ') = '') AS n_blank,
        count(*) FILTER (NOT is_numeric) - n_blank AS n_not_numeric,
        count(*) FILTER (is_numeric AND NOT is_point) AS n_wrong_dimension,
        count(*) FILTER (is_point) AS n_points,
        count(DISTINCT features) FILTER (is_point) AS n_locations
    FROM decoded GROUP BY file_name, dimension)
LEFT JOIN (
    SELECT file_name, list(low ORDER BY axis) AS lower_corner,
        list(high ORDER BY axis) AS upper_corner
    FROM axes GROUP BY ALL) USING (file_name)
"""


def kcenter_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve k-center (3 centers, 3 outliers) on all points of each small point file."""
    result = run_plain(
        split_files_into_lines(read_table(spark, data_dir, "point_files")), k=3, z=3
    )
    return result.files.drop("dimension", "center_ids", "center_features")


def two_round_kcenter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve k-center (10 centers, 50 outliers) for each large point file using 32 coresets."""
    result = run_two_round(
        read_table(spark, data_dir, "point_text"), k=10, z=50, n_shares=32
    )
    result_columns = [
        "center_ids",
        "initial_radius",
        "guesses",
        "final_radius",
        "objective",
    ]
    return result.files.select("file_name", "n_points", "dimension", *result_columns)


def solver_accuracy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the objective using four coresets versus all points, per small point file."""
    lines = split_files_into_lines(read_table(spark, data_dir, "point_files"))
    return compare_solvers(lines, k=3, z=3, n_shares=4)


def kcenter_scaling_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the two-round job with 8, 32 and 128 partitions on this session's cores.

    Timings are reported in seconds per phase.
    """
    lines = read_table(spark, data_dir, "point_text")
    scratch_dir = scratch_path(spark, "scaling")
    return run_scaling_benchmark(
        lines, k=10, z=50, share_counts=[8, 32, 128], folder=scratch_dir
    )
