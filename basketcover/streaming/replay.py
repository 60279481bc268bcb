"""Backfill helpers that replay a stored table through a streaming job in batches."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.sources.text import stream_lines
from basketcover.streaming.base import StreamingJob


def split_by_range(df: DataFrame, column: str, count: int) -> list[DataFrame]:
    """Split into up to ``count`` similarly sized ranges of ``column``, which must not be null."""
    require_at_least(2, count=count)
    quantiles = F.percentile_approx(column, [i / count for i in range(1, count)], 100)
    boundaries = sorted(set(df.agg(quantiles).first()[0] or []))
    predicates = [
        F.lit(False),
        *[F.col(column) <= bound for bound in boundaries],
        F.lit(True),
    ]
    return [
        df.filter(current & ~previous) for previous, current in pairwise(predicates)
    ]


def split_by_hash(df: DataFrame, column: str, count: int) -> list[DataFrame]:
    """Split into ``count`` batches by the hash of ``column``."""
    require_at_least(1, count=count)
    return [
        df.filter(f"pmod(xxhash64({column}), {count}) = {bucket}")
        for bucket in range(count)
    ]


def replay_rows(
    batches: Sequence[DataFrame], job_factory: Callable[[], StreamingJob]
) -> DataFrame:
    """Append each batch to the job's inbox as Parquet and process it with a new job instance."""
    for batch in batches:
        job = job_factory()
        batch.write.mode("append").parquet(input_dir := f"{job.folder}/inbox")
        job.catch_up(
            batch.sparkSession.readStream.schema(batch.schema).parquet(input_dir)
        )
    return job_factory().result()


def replay_lines(
    batches: Sequence[DataFrame], job_factory: Callable[[], StreamingJob]
) -> DataFrame:
    """Replay each batch's ``line`` column as text files, using CRLF to preserve a trailing CR."""
    for batch in batches:
        job = job_factory()
        input_dir = f"{job.folder}/inbox"
        batch.select("line").write.mode("append").text(input_dir, lineSep="\r\n")
        job.catch_up(stream_lines(batch.sparkSession, input_dir))
    return job_factory().result()
