import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from basketcover import limits
from basketcover.errors import InvalidArgumentError
from basketcover.operators.graph import connected_components
from basketcover.operators.spatial.balls import (
    estimate_ball_weights,
    compute_ball_weights,
)
from basketcover.operators.spatial.components import label_components, label_dense_spots
from basketcover.operators.spatial.locations import distinct_locations
from basketcover.operators.spatial.neighbours import most_isolated, near_neighbours
from basketcover.operators.spatial.nets import cover_with_net
from basketcover.operators.spatial.pairs import close_locations, distance_table
from basketcover.operators.spatial.tiling import FAN_OUT, Tiling
from basketcover.runtime import session_settings, create_local_df
from tests import naive
from tests.support import (
    assert_rows_equal,
    generate_clustered_points,
    generate_lattice_points,
    create_points_df,
    collect_sorted_rows,
    create_weighted_points_df,
)

# Edge cases: distances equal to the radius, duplicate locations, a dense cluster,
# and coordinates that would overflow an integer grid index.
DENSE_CLUSTER = {1000 + n: (7.5 + n * 1e-6, 7.5 - n * n * 1e-8) for n in range(80)}
EDGE_CASE_POINTS = {
    **generate_lattice_points(300, side=30),
    **DENSE_CLUSTER,
    2000: (1e30, 0.0),
    2001: (1e30, 1.0),
    2002: (-1e99, 5),
}
POINTS_5D = generate_clustered_points(200, dimension=5)


def count_points_within_radius(points, point_id, radius):
    return sum(
        naive.distance(points[point_id], other) <= radius for other in points.values()
    )


def get_neighbour_distances(points, point_id):
    return sorted(
        naive.distance(points[point_id], points[other_id])
        for other_id in points
        if other_id != point_id
    )


def find_pairs_within_radius(points, radius):
    pairs = combinations(sorted(points), 2)
    return [(a, b) for a, b in pairs if naive.distance(points[a], points[b]) <= radius]


def test_tiling_respects_row_limit_and_preserves_all_locations(spark, tight_tasks):
    tiling = Tiling(distinct_locations(create_points_df(spark, EDGE_CASE_POINTS), 2), 2)
    tile_sizes = Counter(row.tile for row in tiling.locations.collect())
    assert max(tile_sizes.values()) <= limits.TASK_ROWS.of(tiling.locations)
    assert tile_sizes.total() == len(set(EDGE_CASE_POINTS.values()))


def test_tiling_uses_one_level_for_sparse_high_dimensional_points(spark, tight_tasks):
    locations = [
        [x * (axis == nonzero_axis) for axis in range(16)]
        for nonzero_axis in range(16)
        for x in (-1, 1)
    ]
    tiling = Tiling(
        distinct_locations(create_points_df(spark, dict(enumerate(locations))), 16), 16
    )
    assert 0 < max(row.tile for row in tiling.locations.collect()) < FAN_OUT


def test_tiling_rejects_reserved_columns_as_group_keys(spark):
    with pytest.raises(InvalidArgumentError, match="radius"):
        Tiling(create_points_df(spark, EDGE_CASE_POINTS), 2, by=["radius"])


@pytest.mark.parametrize("radius", [0, 5, 1000])
def test_ball_weights_match_brute_force(spark, any_sizing, radius):
    weights_df = compute_ball_weights(
        create_points_df(spark, EDGE_CASE_POINTS), radius, 2
    )
    assert_rows_equal(
        weights_df,
        [
            (point_id, count_points_within_radius(EDGE_CASE_POINTS, point_id, radius))
            for point_id in EDGE_CASE_POINTS
        ],
    )


def test_ball_weights_match_brute_force_with_multilevel_tiling(spark):
    points = generate_clustered_points(700, dimension=3)
    with session_settings(spark, {limits.TASK_ROWS.setting: 4}):
        weights_df = compute_ball_weights(create_points_df(spark, points), 4.0, 3)
    assert_rows_equal(
        weights_df,
        [
            (point_id, count_points_within_radius(points, point_id, 4.0))
            for point_id in points
        ],
    )


def test_estimated_ball_weights_are_bounded_by_inner_and_outer_radius_counts(
    spark, tight_tasks
):
    points = {**generate_clustered_points(300), 5000: (1e300, -1e300)}
    estimates = dict(
        collect_sorted_rows(
            estimate_ball_weights(create_points_df(spark, points), 2.0, 0.5, 2)
        )
    )
    assert estimates.keys() == points.keys()
    for point_id, estimate in estimates.items():
        assert (
            count_points_within_radius(points, point_id, 1.5)
            <= estimate
            <= count_points_within_radius(points, point_id, 2.5)
        )


@pytest.mark.parametrize(
    "points, radius",
    [(EDGE_CASE_POINTS, 2.0), (POINTS_5D, 2.5)],
    ids=["plane", "solid"],
)
def test_close_locations_match_brute_force(spark, any_sizing, points, radius):
    location_counts = Counter(points.values())
    min_id_by_location = {}
    for point_id in sorted(points):
        min_id_by_location.setdefault(points[point_id], point_id)
    expected = [
        (
            a,
            b,
            naive.distance(points[a], points[b]),
            location_counts[points[a]] * location_counts[points[b]],
        )
        for a, b in find_pairs_within_radius(
            naive.select_points(points, min_id_by_location.values()), radius
        )
    ]
    dimension = len(next(iter(location_counts)))
    assert_rows_equal(
        close_locations(create_points_df(spark, points), radius, dimension), expected
    )


def test_distance_table_pairs_only_within_sets(spark, any_sizing):
    point_sets = {
        1: generate_lattice_points(25, 3),
        2: generate_lattice_points(3, 3, first_id=100),
        3: generate_lattice_points(1, 3, first_id=200),
    }
    points_df = create_weighted_points_df(
        spark,
        {
            set_id: (points, dict.fromkeys(points))
            for set_id, points in point_sets.items()
        },
    )
    expected = [
        (set_id, a, b, naive.distance(points[a], points[b]))
        for set_id, points in point_sets.items()
        for a, b in combinations(points, 2)
    ]
    assert_rows_equal(distance_table(points_df, 3, ["set_id"]), expected)


@pytest.mark.parametrize("slack", [1.0, 1.5])
def test_finds_approximate_nearest_neighbour_for_every_point(spark, any_sizing, slack):
    rows = collect_sorted_rows(
        near_neighbours(create_points_df(spark, POINTS_5D), 5, slack)
    )
    assert [point_id for point_id, _, _ in rows] == sorted(POINTS_5D)
    for point_id, neighbour_id, distance in rows:
        assert neighbour_id != point_id
        assert distance == naive.distance(POINTS_5D[point_id], POINTS_5D[neighbour_id])
        assert distance <= slack * get_neighbour_distances(POINTS_5D, point_id)[0]


def test_near_neighbours_handles_single_point_and_duplicate_locations(spark):
    assert near_neighbours(create_points_df(spark, {1: (0, 0)}), 2).isEmpty()
    neighbours_df = near_neighbours(
        create_points_df(spark, {1: (0.0, 0), 2: (-0.0, 0)}), 2
    )
    assert_rows_equal(neighbours_df, [(1, 2, 0.0), (2, 1, 0.0)])


@pytest.mark.parametrize("count", [20, 350])
def test_isolated_points_match_brute_force(spark, any_sizing, count):
    isolation_scores = [
        (point_id, get_neighbour_distances(EDGE_CASE_POINTS, point_id)[2])
        for point_id in EDGE_CASE_POINTS
    ]
    expected = sorted(isolation_scores, key=lambda row: (-row[1], row[0]))[:count]
    assert_rows_equal(
        most_isolated(create_points_df(spark, EDGE_CASE_POINTS), 2, nth=3, count=count),
        expected,
    )


def test_most_isolated_returns_empty_with_too_few_neighbours(spark):
    assert most_isolated(
        create_points_df(spark, generate_lattice_points(5)), 2, nth=5, count=10
    ).isEmpty()


@pytest.mark.parametrize("radius", [1.0, 2.0, 12.0])
def test_components_match_brute_force(spark, any_sizing, radius):
    components = naive.components(
        EDGE_CASE_POINTS, find_pairs_within_radius(EDGE_CASE_POINTS, radius)
    )
    labels_df = label_components(create_points_df(spark, EDGE_CASE_POINTS), radius, 2)
    assert_rows_equal(
        labels_df,
        [
            (point_id, min(component), len(component))
            for point_id, component in components.items()
        ],
    )


def test_dense_spots_exclude_low_density_points(spark, tight_tasks):
    core_points = naive.select_points(
        EDGE_CASE_POINTS,
        [
            point_id
            for point_id in EDGE_CASE_POINTS
            if count_points_within_radius(EDGE_CASE_POINTS, point_id, 2) >= 5
        ],
    )
    components = naive.components(core_points, find_pairs_within_radius(core_points, 2))
    labels_df = label_dense_spots(
        create_points_df(spark, EDGE_CASE_POINTS), 2, min_weight=5, dimension=2
    )
    assert_rows_equal(
        labels_df,
        [
            (point_id, min(component), len(component))
            for point_id, component in components.items()
        ],
    )


def test_graph_contraction_handles_chains_and_stars(spark, any_sizing):
    chain_edges = list(pairwise(random.Random(1).sample(range(400), 400)))
    edges = [
        *chain_edges,
        *[(1000, leaf) for leaf in range(1001, 1100)],
        (2000, 2001),
        (3000, 3000),
    ]
    labels = dict(
        collect_sorted_rows(
            connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
        )
    )
    components = naive.components(labels, edges[:-1])
    assert len(labels) == 502
    assert len(set(labels.values())) == 3
    assert all(label in components[node] for node, label in labels.items())


@pytest.mark.parametrize("radius", [1.0, 6.0])
def test_net_covers_all_points_with_separated_centers(spark, any_sizing, radius):
    rows = collect_sorted_rows(
        cover_with_net(create_points_df(spark, EDGE_CASE_POINTS), radius, 2)
    )
    center_ids = {center_id for _, center_id, _ in rows}
    assert [point_id for point_id, _, _ in rows] == sorted(EDGE_CASE_POINTS)
    assert (
        find_pairs_within_radius(
            naive.select_points(EDGE_CASE_POINTS, center_ids), radius
        )
        == []
    )
    for point_id, center_id, distance in rows:
        assert (
            distance
            == naive.distance(EDGE_CASE_POINTS[point_id], EDGE_CASE_POINTS[center_id])
            <= radius
        )
        assert point_id not in center_ids or center_id == point_id
