"""Operators that return one row per pair. Nothing else in the library builds on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_positive
from basketcover.functions.vectors import distance
from basketcover.limits import PAIRING_ROWS
from basketcover.operators.skew import GroupSlicer
from basketcover.operators.spatial.locations import distinct_locations
from basketcover.runtime import materialize, repartition_by_keys

# A point has 3^n neighbouring cells, so the grid spans only the first few axes.
GRID_AXES = 3

# Cells are slightly wider than the radius to absorb rounding error in cell indices up to
# MAX_CELL_INDEX. Points beyond that are clamped to the outermost cells.
CELL_MARGIN = 1.001
MAX_CELL_INDEX = 2**40


def _join_in_blocks(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join on ``by`` where ``id_a < id_b``, splitting large groups into bounded-size blocks.

    A group in ``left`` must be at most a few times as large as the largest group in ``right``.
    """
    limit, keys = PAIRING_ROWS.of(right), list(by)
    right_slicer = GroupSlicer(right, by, limit)
    if right_slicer.needed:
        left_slicer = GroupSlicer(left, by, limit)
        keys = [*by, "_row", "_column"]
        left = right_slicer.copy(left_slicer.deal(left, "id_a", "_row"), "_column")
        right = left_slicer.copy(right_slicer.deal(right, "id_b", "_column"), "_row")
    return (
        repartition_by_keys(left, keys)
        .join(repartition_by_keys(right, keys), keys)
        .filter("id_a < id_b")
    )


def distance_table(points: DataFrame, dimension: int, by: Sequence[str]) -> DataFrame:
    """Compute all pairwise distances within each group, with the lower id as ``point_a``."""
    left = points.selectExpr(*by, "point_id AS id_a", "features AS a")
    right = points.selectExpr(*by, "point_id AS id_b", "features AS b")
    return (
        _join_in_blocks(left, right, by)
        .withColumn("distance", distance("a", "b", dimension))
        .selectExpr(*by, "id_a AS point_a", "id_b AS point_b", "distance")
    )


def close_locations(points: DataFrame, radius: float, dimension: int) -> DataFrame:
    """Return pairs of distinct locations within ``radius``, identified by their lowest point ids.

    Uses an equi-join on grid cells as wide as the radius, so in low dimensions the number of
    candidate pairs stays within a constant factor of the result size.
    """
    require_positive(radius=radius)
    cell_columns = {
        f"cell_{axis}": F.expr(
            f"floor(least(greatest(features[{axis}] / {radius * CELL_MARGIN}D, "
            f"{-MAX_CELL_INDEX}D), {MAX_CELL_INDEX}D))"
        )
        for axis in range(min(dimension, GRID_AXES))
    }
    locations = materialize(
        distinct_locations(points, dimension).withColumns(cell_columns)
    )
    left = locations.selectExpr(
        *cell_columns, "point_id AS id_a", "features AS a", "weight AS n_a"
    )
    right = locations.selectExpr(
        *cell_columns, "point_id AS id_b", "features AS b", "weight AS n_b"
    )
    for cell in cell_columns:
        left = left.withColumn(
            cell, F.expr(f"explode(array({cell} - 1, {cell}, {cell} + 1))")
        )
    return (
        _join_in_blocks(left, right, list(cell_columns))
        .withColumn("distance", distance("a", "b", dimension))
        .filter(F.col("distance") <= radius)
        .withColumn("n_point_pairs", F.col("n_a") * F.col("n_b"))
        .selectExpr(
            "id_a AS location_a", "id_b AS location_b", "distance", "n_point_pairs"
        )
    )
