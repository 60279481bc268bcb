"""Helpers for applying a NumPy step function to bounded batches of rows.

A step takes Arrow tables and yields dicts of equal-length columns. These helpers batch and group
its input rows, and prepend the grouping key to its output.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketcover.limits import BATCH_ROWS, TASK_ROWS
from basketcover.operators.skew import GroupSlicer, collect_if_small
from basketcover.runtime import repartition_by_keys

Columns = dict[str, Any]
Step = Callable[[pa.Table], Iterable[Columns]]
PairStep = Callable[[pa.Table, pa.Table], Iterable[Columns]]


def column_ddl(rows: DataFrame, names: Sequence[str]) -> list[str]:
    """Return ``name type`` DDL declarations for the named columns of ``rows``."""
    types = dict(rows.dtypes)
    return [f"`{name}` {types[name]}" for name in names]


def to_column_dict(table: pa.Table) -> Columns:
    """Convert a table to a step's column dict; undeclared columns are dropped on output."""
    return dict(zip(table.column_names, table.columns, strict=True))


def split_groups(table: pa.Table, by: Sequence[str]) -> Iterator[pa.Table]:
    """Yield one table per distinct ``by`` key, preserving row order."""
    if not by:
        if table.num_rows:
            yield table
        return
    indexed = table.select(by).append_column(
        "_row", pa.array(np.arange(table.num_rows))
    )
    groups = indexed.group_by(by, use_threads=False).aggregate([("_row", "list")])
    for row_indices in groups["_row_list"]:
        yield table.take(row_indices.values)


def _group_key(table: pa.Table, by: Sequence[str]) -> tuple:
    return tuple(table[name][0].as_py() for name in by)


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield tables of ``size`` rows; the last includes the remainder to avoid a tiny batch."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        while n_buffered >= 2 * size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, size).combine_chunks()
            buffer = table.slice(size).to_batches()
            n_buffered = n_buffered - size
    if n_buffered:
        yield pa.Table.from_batches(buffer).combine_chunks()


class _OutputSchema:
    """Defines a step's output schema and converts its results to that schema."""

    def __init__(self, rows: DataFrame, by: Sequence[str], columns: Sequence[str]):
        self.by = list(by)
        self.schema = StructType.fromDDL(", ".join([*column_ddl(rows, by), *columns]))
        self.arrow_schema = to_arrow_schema(self.schema)

    def batches(
        self, group: pa.Table, results: Iterable[Columns]
    ) -> Iterator[pa.RecordBatch]:
        for result in results:
            if n_rows := len(next(iter(result.values()))):
                keys = {name: pa.repeat(group[name][0], n_rows) for name in self.by}
                yield from pa.Table.from_pydict(
                    {**result, **keys}, self.arrow_schema
                ).to_batches()

    def table(self, group: pa.Table, results: Iterable[Columns]) -> pa.Table:
        return pa.Table.from_batches(
            list(self.batches(group, results)), self.arrow_schema
        )


def map_batches(
    rows: DataFrame, step: Step, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run ``step`` on each group within each batch, without a shuffle."""
    output = _OutputSchema(rows, by, columns)
    batch_size = BATCH_ROWS.of(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches, batch_size):
            for group in split_groups(table, output.by):
                yield from output.batches(group, step(group))

    return rows.mapInArrow(run, output.schema)


def map_groups(
    rows: DataFrame, step: Step, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run ``step`` once per group. The caller must ensure that group sizes are bounded."""
    output = _OutputSchema(rows, by, columns)

    def run(group: pa.Table) -> pa.Table:
        return output.table(group, step(group))

    return (
        (repartition_by_keys(rows, by) if by else rows)
        .groupBy(*by)
        .applyInArrow(run, output.schema)
    )


def cogroup_slices(
    points: DataFrame,
    side_input: DataFrame,
    step: PairStep,
    columns: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Run ``step`` on bounded slices of each group of ``points``, cogrouped with its side input.

    ``side_input`` rows are replicated to every slice of their group, and the caller must ensure
    that their group sizes are bounded.
    """
    output = _OutputSchema(points, by, columns)
    slicer = GroupSlicer(points, by, BATCH_ROWS.of(points))
    keys = [*by, "_slice"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return output.table(
            left, step(left, right) if left.num_rows and right.num_rows else ()
        )

    salted = repartition_by_keys(slicer.deal(points, "point_id", "_slice"), keys)
    # Fresh column ids avoid self-join ambiguity when both sides derive from the same DataFrame.
    replicated = repartition_by_keys(
        slicer.copy(side_input.toDF(*side_input.columns), "_slice"), keys
    )
    return (
        salted.groupBy(*keys)
        .cogroup(replicated.groupBy(*keys))
        .applyInArrow(run, output.schema)
    )


def map_batches_with_broadcast(
    points: DataFrame,
    side_input: pa.Table,
    step: PairStep,
    columns: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Broadcast a size-checked ``side_input`` and run ``step`` map-side on matching groups."""
    broadcast_groups = points.sparkSession.sparkContext.broadcast(
        {_group_key(group, by): group for group in split_groups(side_input, by)}
    )

    def run_with_side_input(group: pa.Table) -> Iterable[Columns]:
        side_group = broadcast_groups.value.get(_group_key(group, by))
        return () if side_group is None else step(group, side_group)

    return map_batches(points, run_with_side_input, columns, by)


class PartialAggregation(NamedTuple):
    """A step that can run on part of a group's side input, and a function to merge its results."""

    step: PairStep
    merge: Callable[[DataFrame], DataFrame]


def map_batches_with_side_input(
    points: DataFrame,
    side_input: DataFrame,
    step: PairStep,
    columns: Sequence[str],
    by: Sequence[str] = (),
    in_parts: PartialAggregation | None = None,
) -> DataFrame:
    """Run ``step`` on batches of each group's points together with its ``side_input`` rows.

    ``side_input`` is broadcast if it is small, and shuffled to slices of the points otherwise. Its
    group sizes must be bounded unless ``in_parts`` provides a partial aggregation over slices.
    """
    if (table := collect_if_small(side_input)) is not None:
        return map_batches_with_broadcast(points, table, step, columns, by)
    if (
        in_parts is None
        or not (slicer := GroupSlicer(side_input, by, TASK_ROWS.of(side_input))).needed
    ):
        return cogroup_slices(points, side_input, step, columns, by)
    replicated = slicer.copy(points, "_part")
    salted = slicer.deal(side_input, ", ".join(side_input.columns), "_part")
    partial_results = cogroup_slices(
        replicated, salted, in_parts.step, columns, [*by, "_part"]
    )
    return in_parts.merge(partial_results.drop("_part"))
