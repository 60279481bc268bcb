"""Remove invalid lines and outliers from point files, and reconcile the line counts."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcover.errors import ReconciliationError, require_at_least
from basketcover.jobs.kcenter import FILE, solve_in_two_rounds
from basketcover.jobs.timing import Stopwatch
from basketcover.operators.centers.assignment import assign_nearest_center
from basketcover.operators.centers.objective import farthest_points
from basketcover.operators.skew import join_lookup
from basketcover.runtime import materialize
from basketcover.sinks.tables import write_new
from basketcover.sources.point_text import decode_points
from basketcover.sources.text import read_numbered_lines

logger = logging.getLogger(__name__)


def clean_point_files(
    spark: SparkSession, path: str, folder: str, k: int, z: int, n_shares: int
) -> DataFrame:
    """Split the files at ``path`` into ``kept`` text and ``quarantined`` rows in a new ``folder``.

    For each file, k centers are computed from ``n_shares`` coresets, and the z points farthest
    from them are flagged as outliers. The remaining points are written unchanged to
    ``kept/file_name=<name>``; reading the part files in name order preserves the line order.
    Each ``<name>`` starts at the last component of ``path`` before any wildcard.

    Return one row per line with ``file_name``, a 1-based ``line_no``, ``center_line_no``,
    ``distance`` and ``status`` (``kept``, ``outlier`` or ``invalid``).
    """
    require_at_least(1, k=k, n_shares=n_shares)
    require_at_least(0, z=z)
    stopwatch = Stopwatch("point file cleaning")
    with stopwatch.phase("reading"):
        lines = read_numbered_lines(spark, path, partitions=n_shares)
        decoded = decode_points(lines).withColumn("point_id", F.col("line_id") + 1)
        points = decoded.filter(F.isnull("reason")).select(
            *FILE, "point_id", "features", "line"
        )
    solutions = solve_in_two_rounds(
        materialize(points.drop("line")), k, z, n_shares, stopwatch
    )
    with stopwatch.phase("writing"):
        invalid_lines = decoded.filter(F.isnotnull("reason")).selectExpr(
            *FILE, "point_id", "line", "'invalid' AS status"
        )
        labelled_lines = materialize(
            _flag_outliers(points, solutions, z).unionByName(invalid_lines, True)
        )
        column_mapping = {"point_id": "line_no", "center_id": "center_line_no"}
        labelled_lines = _with_relative_paths(labelled_lines, path).withColumnsRenamed(
            column_mapping
        )
        _write_outputs(labelled_lines, decoded.count(), folder)
    return labelled_lines.select(
        *FILE, "line_no", "center_line_no", "distance", "status"
    )


def _flag_outliers(points: DataFrame, solutions: DataFrame, z: int) -> DataFrame:
    centers = solutions.selectExpr(
        *FILE,
        "inline(arrays_zip(center_ids, center_features)) AS (center_id, features)",
    )
    sort_key = F.struct("distance", F.negate("point_id").alias("earliness"))
    outliers_by_file = farthest_points(points, centers, z, FILE).groupBy(*FILE)
    thresholds = materialize(outliers_by_file.agg(F.min(sort_key).alias("bar")))
    return (
        join_lookup(
            assign_nearest_center(points, centers, FILE, keep=["line"]),
            thresholds,
            FILE,
            "left",
        )
        .withColumn(
            "status", F.when(sort_key >= F.col("bar"), "outlier").otherwise("kept")
        )
        .drop("bar")
    )


def _with_relative_paths(df: DataFrame, path: str) -> DataFrame:
    """Trim file URIs to start at the last component of ``path`` before any wildcard."""
    anchor = re.sub(r"[^/]*[*?\[{].*", "", path).rstrip("/").rpartition("/")[2]
    # A plus sign is literal in a URI, so escape it to stop url_decode turning it into a space.
    decoded_uri = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    return df.withColumn(
        "file_name", F.regexp_replace(decoded_uri, rf"^.*?/(?=\Q{anchor}\E(/|$))", "")
    )


def _write_outputs(labelled_lines: DataFrame, n_lines: int, folder: str) -> None:
    sort_cols = [*FILE, "line_no"]
    kept_lines = (
        labelled_lines.filter("status = 'kept'")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    kept_lines.select(*FILE, "line").write.partitionBy(*FILE).text(f"{folder}/kept")
    rejected_lines = labelled_lines.filter("status != 'kept'").select(
        *sort_cols, "line", "status"
    )
    n_quarantined = write_new(rejected_lines, f"{folder}/quarantined").count()
    n_kept = labelled_lines.sparkSession.read.text(
        f"{folder}/kept", lineSep="\n"
    ).count()
    if n_kept + n_quarantined != n_lines:
        raise ReconciliationError(
            f"{n_kept} kept + {n_quarantined} quarantined != {n_lines} lines"
        )
    logger.info("%s: kept %d lines and quarantined %d", folder, n_kept, n_quarantined)
