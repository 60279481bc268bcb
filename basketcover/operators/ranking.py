"""Top-N, row numbering and running totals that avoid sorting an entire group in one task."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcover.limits import MERGE_ROWS
from basketcover.operators.skew import broadcast_if_small
from basketcover.runtime import materialize, get_shuffle_partitions

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def top_rows(
    rows: DataFrame,
    order: Sequence[str | Column],
    limit: int,
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in the ``rank`` column.

    The limit is applied per partition before the shuffle. Spark does this automatically for small
    limits; for larger ones it is done explicitly here. If the per-partition results could be too
    large for one task, they are merged in two stages.
    """

    def limit_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(rank, row_number).filter(F.col(rank) <= limit)

    def limit_per_partition(df: DataFrame, partition_id: Column) -> DataFrame:
        return limit_per_group(
            df.withColumn("_part", partition_id), [*by, "_part"]
        ).drop("_part")

    n_partitions = get_shuffle_partitions(rows.sparkSession)
    needs_two_stages = limit * n_partitions > MERGE_ROWS.of(rows)
    if (by or needs_two_stages) and limit > int(
        rows.sparkSession.conf.get(GROUP_LIMIT_SETTING)
    ):
        rows = limit_per_partition(rows, F.spark_partition_id())
    if needs_two_stages:
        rows = limit_per_partition(
            rows, F.spark_partition_id() % math.isqrt(n_partitions)
        )
    return limit_per_group(rows if by else rows.orderBy(*order).limit(limit), by)


def number_rows_from_runs(
    rows: DataFrame, by: Sequence[str], run_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row number per group. ``_row`` must be consecutive within each sorted run.

    Only one summary row per run is sorted, to compute that run's offset within its group.
    """
    preceding = (
        Window.partitionBy(*by)
        .orderBy(*run_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("_count").over(preceding), F.lit(0)) - F.col("_first")
    offsets = materialize(
        rows.groupBy(*by, *run_keys)
        .agg(F.count("*").alias("_count"), F.min("_row").alias("_first"))
        .select(*by, *run_keys, offset.alias("_shift"))
    )
    return (
        rows.join(broadcast_if_small(offsets), [*by, *run_keys])
        .withColumn(output_col, F.col("_row") + F.col("_shift"))
        .drop("_row", "_shift")
    )


def _sorted_runs(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    position_cols = {
        "_run": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(sorted_rows.withColumns(position_cols))


def number_rows(
    rows: DataFrame, order: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 0-based row number per group as ``output_col``."""
    return number_rows_from_runs(
        _sorted_runs(rows, [*by, *order]), by, ["_run"], output_col
    ).drop("_run")


def nth_largest(rows: DataFrame, column: str, rank: int, n_rows: int) -> float | None:
    """Return the exact ``rank``-th largest of ``n_rows`` values, or None if there are too few.

    Intended for ranks too large for a top-N query. An approximate percentile gives a lower bound
    on the result, so only the values above that bound are sorted.
    """
    if rank > n_rows:
        return None
    quantile = 1 - rank / n_rows - 2 / SKETCH_ACCURACY
    estimate = F.percentile_approx(column, max(quantile, 0.0), SKETCH_ACCURACY)
    lower_bound = rows.agg(estimate).first()[0]
    tail = rows.filter(F.col(column) > lower_bound).select(
        F.negate(column).alias("negated")
    )
    nth_row = (
        number_rows(tail, ["negated"], "place")
        .filter(F.col("place") == rank - 1)
        .first()
    )
    return lower_bound if nth_row is None else -nth_row.negated


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: str,
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima by ``order``, each given as ``{output column: source column}``.

    Large groups are range-partitioned into sorted runs. Each run is aggregated independently and
    then combined with the totals of the preceding runs.
    """
    aggs: dict[str, tuple[Callable[[str], Column], str]] = {
        **{name: (F.sum, source) for name, source in sums.items()},
        **{name: (F.max, source) for name, source in (maxima or {}).items()},
    }
    runs = _sorted_runs(rows, [*by, order])
    keys = [*by, "_run"]
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_cols = [
        agg_fn(name).over(preceding).alias(name) for name, (agg_fn, _) in aggs.items()
    ]
    prior_totals = (
        runs.groupBy(*keys)
        .agg(*[agg_fn(source).alias(name) for name, (agg_fn, source) in aggs.items()])
        .select(*keys, F.struct(*prior_cols).alias("_carry"))
    )
    columns = {}
    for name, (agg_fn, source) in aggs.items():
        local = agg_fn(source).over(Window.partitionBy(*keys).orderBy(order))
        prior = F.col("_carry")[name]
        columns[name] = (
            local + F.zeroifnull(prior) if name in sums else F.greatest(local, prior)
        )
    return (
        runs.join(prior_totals, keys)
        .withColumns(columns)
        .drop("_run", "_row", "_carry")
    )
