"""Parser for point text: one point per line, as comma-separated coordinates of any dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.functions.fields import with_pushdown_barrier, to_double_array
from basketcover.functions.vectors import is_finite
from basketcover.operators.ranking import number_rows
from basketcover.operators.skew import join_lookup
from basketcover.runtime import materialize

REJECTION_REASONS = ("blank", "not_numeric", "wrong_dimension")


def decode_points(lines: DataFrame, keep_lines: bool = True) -> DataFrame:
    """Parse numbered lines, adding ``features``, the file's ``dimension`` and ``reason``.

    The input is scanned only once. Each file's dimension is inferred from its first line of finite
    numbers. ``reason`` is one of ``REJECTION_REASONS`` for an invalid line, and null otherwise.
    If ``keep_lines`` is false, the raw text is dropped before checkpointing.
    """
    all_finite = is_finite(F.array_min("features")) & is_finite(F.array_max("features"))
    parsed_df = materialize(
        lines.withColumn(
            "features", with_pushdown_barrier(to_double_array(F.col("line")))
        )
        .withColumn("features", F.when(all_finite, F.col("features")))
        .withColumn("_blank", F.trim("line") == "")
        .drop(*([] if keep_lines else ["line"]))
    )
    file_dimensions = materialize(
        parsed_df.filter(F.isnotnull("features"))
        .groupBy("file_name")
        .agg(F.min_by(F.size("features"), "line_id").alias("dimension"))
    )
    rejection_reason = (
        F.when(F.col("_blank"), "blank")
        .when(F.isnull("features"), "not_numeric")
        .when(F.size("features") != F.col("dimension"), "wrong_dimension")
    )
    joined_df = join_lookup(parsed_df, file_dimensions, ["file_name"], "left")
    return joined_df.withColumn("reason", rejection_reason).drop("_blank")


def valid_points(decoded_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``point_id`` (the line ID) and ``features`` for each valid line."""
    return decoded_df.filter(F.isnull("reason")).select(
        "file_name", F.col("line_id").alias("point_id"), "features"
    )


def numbered_points(decoded_df: DataFrame) -> DataFrame:
    """Return the valid points with unit ``weight`` and a consecutive ``point_no`` per file."""
    points = decoded_df.filter(F.isnull("reason")).select(
        "line_id", "file_name", "features"
    )
    return number_rows(points, ["line_id"], "point_no", by=["file_name"]).select(
        "line_id",
        "file_name",
        "point_no",
        "features",
        F.lit(1).cast("bigint").alias("weight"),
    )


def describe_files(decoded_df: DataFrame) -> DataFrame:
    """Profile each file: dimension, line counts by status, distinct locations and bounding box."""
    is_valid = F.isnull("reason")
    location = F.when(is_valid, F.col("features")).alias("features")
    line_counts = materialize(
        decoded_df.groupBy("file_name", "dimension", "reason", location).agg(
            F.count("*").alias("n")
        )
    )
    conditions = {
        "n_lines": F.lit(True),
        **{f"n_{reason}": F.col("reason") == reason for reason in REJECTION_REASONS},
        "n_points": is_valid,
    }
    file_stats = line_counts.groupBy("file_name", "dimension").agg(
        *[
            F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ],
        F.count("features").alias("n_locations"),
    )
    bounding_boxes = (
        line_counts.select("file_name", F.posexplode("features").alias("axis", "value"))
        .groupBy("file_name", "axis")
        .agg(F.min("value").alias("lower"), F.max("value").alias("upper"))
        .groupBy("file_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "lower", "upper"))).alias(
                "axes"
            )
        )
        .selectExpr(
            "file_name", "axes.lower AS lower_corner", "axes.upper AS upper_corner"
        )
    )
    return file_stats.join(bounding_boxes, "file_name", "left")
