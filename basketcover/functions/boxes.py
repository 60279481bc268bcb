"""Task-local k-d tree partitioning, with bounding boxes to prune distant blocks of points.

Distance bounds for a box use the same arithmetic as the distances themselves. Rounding is
monotonic, so the bounds hold exactly and a point on the boundary of a ball is never missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from basketcover.functions.matrices import pairwise_distances, row_norms, take

BLOCK_ROWS = 128


def find_median_split(points: np.ndarray) -> tuple[int, float]:
    """Return the widest axis and a threshold that splits distinct points into non-empty sides."""
    axis = int((points.max(axis=0) - points.min(axis=0)).argmax())
    values = points[:, axis]
    middle = (len(values) - 1) // 2
    return axis, min(
        np.partition(values, middle)[middle], values[values < values.max()].max()
    )


def build_balanced_cells(
    sample: np.ndarray, size: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition space into at most ``count`` cells and return their lower and upper corners.

    The cell with the most sample points is split until none has more than ``size`` or there are
    ``count`` cells. Lower bounds are exclusive and upper bounds are inclusive.
    """
    unbounded = np.full(sample.shape[1], np.inf)
    cells = [(sample, -unbounded, unbounded)]
    while len(cells) < count and len(cells[-1][0]) > size:
        points, lower, upper = cells.pop()
        axis, threshold = find_median_split(points)
        is_left = points[:, axis] <= threshold
        axis_mask = np.arange(len(lower)) == axis
        cells.append((points[is_left], lower, np.where(axis_mask, threshold, upper)))
        cells.append((points[~is_left], np.where(axis_mask, threshold, lower), upper))
        cells.sort(key=lambda cell: len(cell[0]))
    return np.array([cell[1] for cell in cells]), np.array([cell[2] for cell in cells])


def split_into_blocks(points: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield sorted row indices for blocks of at most ``size`` nearby, distinct points."""
    stack = [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        if len(rows) <= size:
            yield rows
        else:
            axis, threshold = find_median_split(take(points, rows))
            is_left = points[rows, axis] <= threshold
            stack += [rows[is_left], rows[~is_left]]


def min_distance_to_box(
    points: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from each point to any point in the box."""
    return row_norms(np.maximum(np.maximum(lower - points, points - upper), 0))


def max_distance_to_box(
    points: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the distance from each point to any point in the box."""
    return row_norms(np.maximum(points - lower, upper - points))


class Block(NamedTuple):
    """Point indices (``rows``), candidate query indices (``probes``) and their distance matrix.

    The matrix, ``table``, is None when every point lies within the radius of every query.
    """

    rows: np.ndarray
    probes: np.ndarray
    table: np.ndarray | None


def iter_candidate_blocks(
    points: np.ndarray,
    queries: np.ndarray,
    radii: np.ndarray,
    skip_enclosed: bool = False,
) -> Iterator[Block]:
    """Yield blocks that pair each query exactly once with each distinct point in its radius.

    The caller may shrink ``radii`` in place between blocks.
    """
    stack = [(np.arange(len(points)), np.arange(len(queries)))]
    while stack:
        rows, query_rows = stack.pop()
        block = take(points, rows)
        box = block.min(axis=0), block.max(axis=0)
        query_rows = query_rows[
            min_distance_to_box(take(queries, query_rows), *box) <= radii[query_rows]
        ]
        if skip_enclosed:
            encloses = (
                max_distance_to_box(take(queries, query_rows), *box)
                <= radii[query_rows]
            )
            if encloses.any():
                yield Block(rows, query_rows[encloses], None)
                query_rows = query_rows[~encloses]
        if not len(query_rows):
            continue
        if len(rows) <= BLOCK_ROWS:
            yield Block(
                rows, query_rows, pairwise_distances(block, take(queries, query_rows)).T
            )
        else:
            axis, threshold = find_median_split(block)
            is_left = block[:, axis] <= threshold
            stack += [(rows[is_left], query_rows), (rows[~is_left], query_rows)]


def sum_weights_within_radius(
    points: np.ndarray, weights: np.ndarray, queries: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Sum the weights of the points within each query's radius. Points must be distinct."""
    totals = np.zeros(len(queries), np.int64)
    for rows, query_rows, distances in iter_candidate_blocks(
        points, queries, radii, skip_enclosed=True
    ):
        if distances is None:
            totals[query_rows] += weights[rows].sum()
        else:
            totals[query_rows] += np.einsum(
                "pr,r->p", distances <= radii[query_rows, None], weights[rows]
            )
    return totals
