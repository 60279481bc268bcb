"""Task-local greedy ball covering of weighted points (Charikar et al. 2001).

Each of up to k iterations selects as a center the point with the most uncovered weight within
``inner_radius``, then covers all points within ``outer_radius``. Ties go to the lowest row index.
A covering holds the centers' row indices and the weight each covers. Both index classes return
the same results.
"""

import numpy as np

from basketcover.functions.boxes import iter_candidate_blocks, sum_weights_within_radius
from basketcover.functions.matrices import pairwise_distances, take

Covering = tuple[list[int], list[int]]

# Up to this many points, a full distance matrix is faster than splitting them into blocks.
MAX_DENSE_POINTS = 1_000


def cover_from_distance_matrix(
    distances: np.ndarray,
    weights: np.ndarray,
    k: int,
    inner_radius: float,
    outer_radius: float,
) -> Covering:
    """Compute the greedy covering from a full pairwise distance matrix."""
    in_ball = distances <= inner_radius
    uncovered = weights.copy()
    ball_weights = np.einsum("pr,r->p", in_ball, uncovered)
    centers, covered = [], []
    while len(centers) < k and uncovered.any():
        centers.append(int(ball_weights.argmax()))
        rows = np.flatnonzero(
            (distances[centers[-1]] <= outer_radius) & (uncovered > 0)
        )
        covered.append(int(uncovered[rows].sum()))
        ball_weights -= np.einsum("rp,r->p", in_ball[rows], uncovered[rows])
        uncovered[rows] = 0
    return centers, covered


class DensePointIndex:
    """Index for small point sets, backed by a precomputed distance matrix."""

    def __init__(self, points: np.ndarray, weights: np.ndarray):
        self._table = pairwise_distances(points, points)
        self._weights = weights

    def closest_pair(self) -> tuple[float, bool]:
        """Return the minimum positive distance (0 if none) and whether any points coincide."""
        distances = self._table
        min_distance = float(distances[distances > 0].min()) if distances.any() else 0.0
        return min_distance, bool((distances == 0).sum() > len(distances))

    def cover(self, k: int, inner_radius: float, outer_radius: float) -> Covering:
        return cover_from_distance_matrix(
            self._table, self._weights, k, inner_radius, outer_radius
        )


class BlockedPointIndex:
    """Linear-memory index for large point sets. Only blocks on a ball's boundary are scanned."""

    def __init__(self, points: np.ndarray, weights: np.ndarray):
        _, first_rows, inverse = np.unique(
            points, return_index=True, return_inverse=True, axis=0
        )
        totals = np.zeros(len(points), np.int64)
        np.add.at(totals, first_rows[inverse], weights)
        self._rows = np.sort(first_rows)
        self._points, self._weights = take(points, self._rows), totals[self._rows]
        self._repeated = len(first_rows) < len(points)

    def closest_pair(self) -> tuple[float, bool]:
        """Return the minimum positive distance (0 if none) and whether any points coincide."""
        radii = np.full(len(self._points), np.inf)
        block_minima = []
        n_zeros = 0
        for _, _, distances in iter_candidate_blocks(self._points, self._points, radii):
            n_zeros += (distances == 0).sum()
            if distances.any():
                block_minima.append(float(distances[distances > 0].min()))
                np.minimum(radii, block_minima[-1], out=radii)
        return min(block_minima, default=0.0), self._repeated or bool(
            n_zeros > len(radii)
        )

    def cover(self, k: int, inner_radius: float, outer_radius: float) -> Covering:
        points = self._points
        uncovered = self._weights.copy()
        radii = np.full(len(points), inner_radius)
        ball_weights = sum_weights_within_radius(points, uncovered, points, radii)
        centers, covered = [], []
        while len(centers) < k and uncovered.any():
            center = ball_weights.argmax()
            in_range = (
                pairwise_distances(points[center, None], points)[0] <= outer_radius
            )
            rows = np.flatnonzero(in_range & (uncovered > 0))
            centers.append(int(self._rows[center]))
            covered.append(int(uncovered[rows].sum()))
            ball_weights -= sum_weights_within_radius(
                take(points, rows), uncovered[rows], points, radii
            )
            uncovered[rows] = 0
        return centers, covered


def build_point_index(
    points: np.ndarray, weights: np.ndarray
) -> DensePointIndex | BlockedPointIndex:
    """Build a dense or blocked index, whichever is faster for the number of points."""
    return (DensePointIndex if len(points) <= MAX_DENSE_POINTS else BlockedPointIndex)(
        points, weights
    )
