"""Property-based tests for the NumPy helpers, using generated points with many ties."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from basketcover.functions import boxes, matrices
from tests import naive

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=40
)


@st.composite
def grids(draw, max_points):
    """Generate points on a 0.1-spaced grid, where floating-point rounding breaks distance ties."""
    shape = draw(st.integers(1, max_points)), draw(st.integers(1, 4))
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    return np.asfortranarray(
        27 + rng.integers(draw(st.integers(1, 30)), size=shape) / 10
    )


@hypothesis_settings
@given(grids(40))
def test_pairwise_distances_match_naive_implementation_exactly(points):
    expected = [[naive.distance(a, b) for b in points] for a in points]
    assert matrices.pairwise_distances(points, points).tolist() == expected


@hypothesis_settings
@given(grids(30_000), st.integers(1, 25))
def test_pruned_traversal_matches_full_distance_matrix(points, n_centers):
    traversal = matrices.traverse_farthest_first(points, n_centers)
    distances = matrices.pairwise_distances(points[traversal.picks], points)
    min_distances = np.minimum.accumulate(distances)
    assert traversal.picks.tolist() == [0, *min_distances.argmax(axis=1)[:-1]]
    assert traversal.radii.tolist() == min_distances.max(axis=1).tolist()
    assert (traversal.owner == distances.argmin(axis=0)).all()


@hypothesis_settings
@given(grids(900), st.sampled_from([0, 0.1, 0.5, 2.5]), st.booleans())
def test_candidate_blocks_contain_each_pair_within_radius_once(
    points, radius, skip_enclosed
):
    points = np.unique(points, axis=0)
    pair_counts = np.zeros((len(points), len(points)), int)
    radii = np.full(len(points), radius)
    for rows, probes, distances in boxes.iter_candidate_blocks(
        points, points, radii, skip_enclosed
    ):
        pair_counts[np.ix_(probes, rows)] += (
            True if distances is None else distances <= radius
        )
    assert (
        pair_counts == (matrices.pairwise_distances(points, points) <= radius)
    ).all()


@hypothesis_settings
@given(grids(300), st.integers(1, 64))
def test_every_point_lies_in_exactly_one_cell(points, n_cells):
    lower, upper = boxes.build_balanced_cells(
        np.unique(points[::2], axis=0), 1, n_cells
    )
    in_cell = ((points[:, None] > lower) & (points[:, None] <= upper)).all(axis=2)
    assert (in_cell.sum(axis=1) == 1).all()


@hypothesis_settings
@given(st.lists(st.integers(0, 5)), st.integers(0, 8))
def test_top_k_breaks_ties_by_lowest_index(values, k):
    expected = sorted(range(len(values)), key=lambda i: -values[i])[:k]
    assert matrices.top_k_indices(np.array(values, float), k).tolist() == expected
