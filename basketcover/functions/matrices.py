"""Task-local distance computations on matrices with one point per row."""

import math
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distances computed per vectorised chunk, sized to fit in the CPU cache.
CHUNK_CELLS = 1 << 15

# Widens triangle inequality bounds to allow for floating-point rounding error.
SAFETY_FACTOR = 1 + 1e-9

# Range of positive distances whose squares are representable as doubles.
SHORTEST = math.sqrt(math.ulp(0))
LONGEST = math.sqrt(sys.float_info.max)

# Upper bound on the error in a distance when its squared terms underflow.
UNDERFLOW_MARGIN = 1e9 * SHORTEST


def as_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a column-major matrix."""
    return np.asfortranarray(
        pc.list_flatten(features).to_numpy().reshape(len(features), -1)
    )


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def take(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return ``points[rows]``, preserving column-major layout."""
    return points.T.take(rows, axis=1).T


def iter_row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix into cache-sized chunks."""
    step = max(1, CHUNK_CELLS // max(1, n_columns))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    return np.sqrt(sum(column * column for column in vectors.T))


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, of shape ``(len(left), len(right))``."""
    squares = np.zeros((len(left), len(right)))
    for chunk in iter_row_chunks(len(left), len(right)):
        total = squares[chunk]
        for axis in range(left.shape[1]):
            diff = left[chunk, axis, None] - right[:, axis]
            diff *= diff
            total += diff
    return np.sqrt(squares, out=squares)


def triangle_upper_bound(first: np.ndarray, second: float) -> np.ndarray:
    """Return a triangle inequality upper bound that holds even if squares underflow or overflow."""
    bound = (first + second) * SAFETY_FACTOR + UNDERFLOW_MARGIN
    return np.where(bound < LONGEST, bound, np.inf)


def top_k_indices(
    values: np.ndarray, count: int, at_least: float = -np.inf
) -> np.ndarray:
    """Return the indices of the top ``count`` values, largest first, breaking ties by index."""
    rows = np.flatnonzero(values >= at_least)
    if len(rows) > count:
        rows = np.flatnonzero(values >= np.partition(values[rows], -count)[-count])
    return rows[np.argsort(-values[rows], kind="stable")[:count]]


class NearestCenters(NamedTuple):
    """Each point's nearest center index, and its distances to that and the next nearest center."""

    center: np.ndarray
    distance: np.ndarray
    second_distance: np.ndarray


def find_nearest_centers(
    points: np.ndarray,
    centers: np.ndarray,
    tolerance: float = 0.0,
    include_second: bool = False,
) -> NearestCenters:
    """Find each point's nearest center. Ties within ``tolerance`` go to the lowest index."""
    count = len(points)
    result = NearestCenters(
        np.empty(count, np.int64), np.empty(count), np.full(count, np.inf)
    )
    for chunk in iter_row_chunks(count, len(centers)):
        distances = pairwise_distances(points[chunk], centers)
        rows = np.arange(len(distances))
        nearest = distances.argmin(axis=1)
        if tolerance:
            nearest = (distances <= distances[rows, nearest, None] + tolerance).argmax(
                axis=1
            )
        result.center[chunk], result.distance[chunk] = nearest, distances[rows, nearest]
        if include_second:
            distances[rows, nearest] = np.inf
            result.second_distance[chunk] = distances.min(axis=1)
    return result


class Traversal(NamedTuple):
    """Result of a farthest-first traversal.

    ``picks`` holds the centers' row indices in selection order and ``radii`` the covering radius
    after each selection. For each point, ``owner`` is the position of its nearest center in
    ``picks`` and ``distance`` is the distance to that center.
    """

    picks: np.ndarray
    radii: np.ndarray
    owner: np.ndarray
    distance: np.ndarray

    def totals(self, values: np.ndarray, agg_func: np.ufunc = np.add) -> np.ndarray:
        """Aggregate non-negative point values by assigned center, preserving their dtype."""
        result = np.zeros(len(self.picks), values.dtype)
        agg_func.at(result, self.owner, values)
        return result


def traverse_farthest_first(
    points: np.ndarray,
    size: int,
    tolerance: float = 0.0,
    choose: Callable[[np.ndarray], int] | None = None,
) -> Traversal:
    """Select up to ``size`` centers by farthest-first traversal, starting from the first row.

    Stops early once every point is within ``tolerance`` of a center. Distances within
    ``tolerance`` of each other are ties, resolved in favour of the earlier row or center.
    ``choose`` overrides the default rule of selecting the farthest point.
    """
    center_rows = np.zeros(min(size, len(points)), np.int64)
    radii = []
    labels = np.zeros(len(points), np.int64)
    distances = np.full(len(points), np.inf)
    radius = np.inf
    rows, candidates = np.arange(len(points)), points
    for step in range(len(center_rows)):
        center_rows[step] = (
            choose(distances) if choose else (distances >= radius - tolerance).argmax()
        )
        center = points[center_rows[step], None]
        if step and points.size > CHUNK_CELLS:
            # Triangle inequality pruning: a point at distance d from its current center can only
            # be reassigned if the new center is within 2d of that center.
            half_distances = pairwise_distances(center, points[center_rows[:step]])[
                0
            ] / (2 * SAFETY_FACTOR)
            rows = np.flatnonzero(half_distances.take(labels) <= distances)
            candidates = take(points, rows)
        new_distances = pairwise_distances(center, candidates)[0]
        closer = np.flatnonzero(new_distances + tolerance < distances.take(rows))
        labels[rows[closer]], distances[rows[closer]] = step, new_distances[closer]
        radii.append(radius := distances.max())
        if radius <= tolerance:
            break
    return Traversal(center_rows[: len(radii)], np.array(radii), labels, distances)
