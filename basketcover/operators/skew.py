"""Size checks, salting and slicing for joins and groups with skewed keys.

Keys must not be null.
"""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcover.functions.sizes import quoted, row_size_sql
from basketcover.limits import BROADCAST_BYTES, BROADCAST_ROWS, TASK_ROWS
from basketcover.runtime import materialize, get_shuffle_partitions

MAX_HOT_KEYS = 1_000

# Salt expressions for the rows of a hot key. BY_PARTITION also spreads identical rows.
BY_CONTENT = "xxhash64(*)"
BY_PARTITION = "spark_partition_id()"


def _is_small(df: DataFrame) -> bool:
    n_rows, n_bytes = df.selectExpr(
        "count(*)", f"zeroifnull(sum({row_size_sql(df)}))"
    ).collect()[0]
    return n_rows <= BROADCAST_ROWS.of(df) and n_bytes <= BROADCAST_BYTES.of(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if it is within the broadcast limits."""
    return F.broadcast(df) if _is_small(df) else df


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds the broadcast limits.

    A single pass suffices if every row fits the per-row byte budget (byte limit / row limit).
    Otherwise the total size is measured before the wider rows are collected.
    """
    max_rows = BROADCAST_ROWS.of(df)
    row_fits = f"{row_size_sql(df)} <= {BROADCAST_BYTES.of(df) // max_rows}"
    masked_columns = [
        f"IF({row_fits}, {name}, NULL) AS {name}" for name in map(quoted, df.columns)
    ]
    collected = (
        df.selectExpr(f"IF({row_fits}, true, NULL)", *masked_columns)
        .limit(max_rows + 1)
        .toArrow()
    )
    if collected.num_rows > max_rows or (collected[0].null_count and not _is_small(df)):
        return None
    return (
        df.toArrow() if collected[0].null_count else collected.remove_column(0)
    ).combine_chunks()


def as_lookup(df: DataFrame) -> DataFrame | None:
    """Eagerly evaluate a typically small ``df`` as a lookup table, or return None if it is empty."""
    table = collect_if_small(df)
    if table is None:
        return materialize(df)
    return (
        F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
        if table
        else None
    )


def group_sizes(df: DataFrame, by: Sequence[str], count_col: str = "size") -> DataFrame:
    """Count the rows in each ``by`` group."""
    return df.groupBy(*by).agg(F.count("*").alias(count_col))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    salt_by: str = BY_CONTENT,
) -> DataFrame:
    """Join a skewed ``df`` to a materialized ``lookup``, broadcasting if small and salting if not.

    Pass known or estimated row counts per key as ``sizes`` to avoid computing them.
    """
    if _is_small(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    sizes = group_sizes(df, keys) if sizes is None else sizes
    return salted_join(df, lookup, keys, sizes, how, salt_by)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame,
    how: str = "inner",
    salt_by: str = BY_CONTENT,
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting hot keys to spread their rows across tasks.

    ``sizes`` holds the join keys and their row counts in ``size``. Only the ``MAX_HOT_KEYS``
    largest keys are broadcast and salted; any key past that cap has less than
    ``1 / MAX_HOT_KEYS`` of the rows.
    """
    rows_per_task = TASK_ROWS.of(df)
    salt_col, n_salts_col = (
        f"_{name}_{uuid.uuid4().hex}" for name in ("salt", "salts")
    )
    n_salts = F.least(
        F.ceil(F.col("size") / rows_per_task),
        F.lit(get_shuffle_partitions(df.sparkSession)),
    )
    hot_keys = F.broadcast(
        sizes.filter(F.col("size") > rows_per_task)
        .orderBy(F.desc("size"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, n_salts.alias(n_salts_col))
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        return (
            side.join(hot_keys, list(keys), "left")
            .withColumn(salt_col, F.expr(salt_expr))
            .drop(n_salts_col)
        )

    salted_df = add_salt(df, f"pmod({salt_by}, coalesce({n_salts_col}, 1))")
    replicated_lookup = add_salt(
        lookup, f"explode(sequence(0L, coalesce({n_salts_col}, 1) - 1))"
    )
    return salted_df.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


class GroupSlicer:
    """Computes group sizes once and splits groups with more than ``limit`` rows into slices.

    ``needed`` is True if any group exceeds the limit. If ``by`` is empty, the whole table is one
    group. Given a per-row ``cost``, such as size in bytes, the limit applies to the total cost.
    """

    def __init__(
        self, df: DataFrame, by: Sequence[str], limit: int, cost: Column | int = 1
    ):
        slice_counts = df.groupBy(*by).agg(
            F.ceil(F.sum(F.lit(cost)) / limit).alias("_slices")
        )
        self._by = list(by)
        self._usual_count = 1 if by else slice_counts.collect()[0][0] or 1
        self._oversized = as_lookup(slice_counts.filter("_slices > 1")) if by else None
        self.needed = self._oversized is not None or self._usual_count > 1

    def small_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups within the limit."""
        if self._oversized is None:
            return df.limit(0) if self.needed else df
        return df.join(self._oversized, self._by, "left_anti")

    def large_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that exceed the limit."""
        if self._oversized is None:
            return df if self.needed else df.limit(0)
        return df.join(self._oversized, self._by, "left_semi")

    def deal(self, df: DataFrame, id_expr: str, slice_col: str) -> DataFrame:
        """Assign each row to one slice by hashing ``id_expr``.

        The hash includes the slice count to decorrelate this split from earlier ones.
        """
        return self._numbered(
            df, slice_col, f"pmod(xxhash64({id_expr}, _slices), _slices)"
        )

    def copy(self, df: DataFrame, slice_col: str) -> DataFrame:
        """Replicate each row to every slice of its group."""
        return self._numbered(df, slice_col, "explode(sequence(0L, _slices - 1))")

    def _numbered(self, df: DataFrame, slice_col: str, slice_expr: str) -> DataFrame:
        n_slices = F.lit(self._usual_count).cast("bigint")
        if self._oversized is not None:
            df = df.join(self._oversized, self._by, "left")
            n_slices = F.coalesce("_slices", n_slices)
        return (
            df.withColumn("_slices", n_slices)
            .withColumn(slice_col, F.expr(slice_expr))
            .drop("_slices")
        )
