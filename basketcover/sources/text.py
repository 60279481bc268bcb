"""Text readers that return ``file_name``, ``line`` and, where order matters, ``line_id``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcover.errors import InvalidLineError, require_at_least
from basketcover.limits import TASK_ROWS
from basketcover.operators.ranking import number_rows_from_runs
from basketcover.runtime import materialize, repartition_by_keys


def _line_columns() -> list[Column]:
    """Build ``file_name`` and ``line`` columns for LF-delimited text, stripping a trailing CR."""
    line = F.expr(r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)")
    return [F.col("_metadata.file_path").alias("file_name"), line.alias("line")]


def _repartition_lines(lines: DataFrame, partitions: int | None) -> DataFrame:
    """Optionally repartition so a compressed file, read by one task, can be parsed in parallel."""
    if partitions is None:
        return lines
    require_at_least(1, partitions=partitions)
    return lines.repartition(partitions)


def read_lines(
    spark: SparkSession, path: str, partitions: int | None = None
) -> DataFrame:
    """Read lines from a file, directory or glob, repartitioning evenly if ``partitions`` is set."""
    return _repartition_lines(
        spark.read.text(path, lineSep="\n").select(*_line_columns()), partitions
    )


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from files as they arrive in ``input_dir``."""
    return spark.readStream.text(input_dir, lineSep="\n").select(*_line_columns())


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    as_one_file: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Read lines with a zero-based ``line_id`` per file, independent of Spark's input splits.

    If ``as_one_file`` is set, the files are concatenated in name order as one file named ``path``.
    If ``partitions`` is set, the lines are repartitioned evenly after numbering.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            *_line_columns(),
            F.col("_metadata.file_block_start").alias("_offset"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    if as_one_file:
        numbered_lines = number_rows_from_runs(
            lines, [], ["file_name", "_offset"], "line_id"
        )
        numbered_lines = numbered_lines.withColumn("file_name", F.lit(path))
    else:
        numbered_lines = number_rows_from_runs(
            lines, ["file_name"], ["_offset"], "line_id"
        )
    return _repartition_lines(
        numbered_lines.select("line_id", "file_name", "line"), partitions
    )


def split_files_into_lines(files: DataFrame) -> DataFrame:
    """Explode whole-file rows (``file_name``, ``body``) into numbered lines.

    Large files are spread across partitions in chunks; a small file stays in one partition.
    """
    lines = F.split(F.regexp_replace("body", r"\r?\n\z", ""), r"\r?\n")
    numbered_lines = (
        files.filter(F.col("body") != "")
        .select("file_name", F.posexplode(lines).alias("line_id", "line"))
        .withColumn("stretch", F.expr(f"line_id div {TASK_ROWS.of(files)}"))
    )
    return repartition_by_keys(numbered_lines, ["file_name", "stretch"]).select(
        F.col("line_id").cast("bigint"), "file_name", "line"
    )


def require_valid(decoded_df: DataFrame) -> None:
    """Raise ``InvalidLineError`` if any decoded line has a rejection ``reason``."""
    bad_row = (
        decoded_df.filter(F.col("reason").isNotNull())
        .select("file_name", "reason", "line")
        .first()
    )
    if bad_row is not None:
        raise InvalidLineError(
            f"{bad_row.file_name}: invalid line ({bad_row.reason}): {bad_row.line!r}"
        )
