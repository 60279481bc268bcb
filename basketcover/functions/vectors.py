"""Column expressions for points stored as ``array<double>``.

When the dimension is known, expressions are unrolled per coordinate so they stay within codegen.
Squares are always summed from the first coordinate to the last, as in ``matrices``, so distances
are bit-identical in Spark and NumPy and ties break the same way. Coordinates are read with
``get`` because Catalyst may evaluate an expression before the filter that drops invalid rows.
"""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DOUBLE = sys.float_info.max


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN, which Spark orders above every number."""
    return F.abs(value) <= MAX_DOUBLE


def is_valid_point(features: str, dimension: int) -> Column:
    """Check that ``features`` contains exactly ``dimension`` finite numbers."""
    all_finite = all_axes_match(
        f"abs(get({features}, {{axis}})) <= {MAX_DOUBLE}", dimension
    )
    return (F.size(features) == dimension) & all_finite


def map_axes(template: str, dimension: int) -> Column:
    """Expand a SQL ``template``, such as ``avg(features[{axis}])``, per axis into an array."""
    return F.expr(
        f"array({', '.join(template.format(axis=axis) for axis in range(dimension))})"
    )


def all_axes_match(template: str, dimension: int) -> Column:
    """Check that the SQL predicate ``template`` holds for every ``{axis}``."""
    return F.expr(" AND ".join(template.format(axis=axis) for axis in range(dimension)))


def snap_to_grid(features: str, max_shift: float, dimension: int) -> Column:
    """Snap points to a grid fine enough that none moves by more than ``max_shift``.

    Coordinates so large that rounding error would approach the cell size are left unchanged.
    """
    value = f"get({features}, {{axis}})"
    cell_size = 1.99 * max_shift / math.sqrt(dimension)
    snapped = f"rint({value} / {cell_size}D) * {cell_size}D"
    return map_axes(
        f"IF(abs({value}) < {cell_size * 2**40}D, {snapped}, {value})", dimension
    )


def distance(left: str, right: str, dimension: int) -> Column:
    """Return the Euclidean distance between two points of a known dimension."""
    diffs = [
        f"(get({left}, {axis}) - get({right}, {axis}))" for axis in range(dimension)
    ]
    return F.expr(f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})")
