"""Tests for the deterministic solvers, checked against brute-force implementations."""

import random

import numpy as np
import pytest

from basketcover.errors import InvalidArgumentError
from basketcover.functions.coverings import BlockedPointIndex
from basketcover.limits import SEARCH_ROWS, TASK_ROWS
from basketcover.operators.centers.greedy import cover_greedily
from basketcover.operators.centers.guesses import InitialRadiusStrategy, SearchConfig
from basketcover.operators.centers.search import center_rows, radius_guesses, solve
from basketcover.operators.centers.traversal import farthest_first
from basketcover.operators.centers.two_round import solve_coresets, share_coresets
from basketcover.operators.spatial import balls
from basketcover.runtime import (
    SHUFFLE_SETTING,
    materialize,
    session_settings,
    create_local_df,
)
from tests import naive
from tests.support import (
    assert_rows_equal,
    generate_clustered_points,
    generate_lattice_points,
    create_points_df,
    collect_sorted_rows,
    create_weighted_points_df,
)


def with_unit_weights(points):
    return points, dict.fromkeys(points, 1)


def with_skewed_weights(points):
    """Pair points with weights that include zeros and integers exceeding double precision."""
    return points, {
        point_id: [0, 1, 3, 1, 2**53 + point_id, 2, 1][point_id % 7]
        for point_id in points
    }


def expected_guesses(point_sets, config):
    for set_id, (points, weights) in point_sets.items():
        trace = naive.radius_search(points, weights, config.k, config.z, config.alpha)
        for guess_no, (radius, centers, uncovered) in enumerate(trace, 1):
            center_records = [
                (point_id, points[point_id], covered)
                for point_id, _, covered, _ in centers
            ]
            yield set_id, guess_no, trace[0][0], radius, uncovered, center_records


@pytest.mark.parametrize(
    "points",
    [generate_clustered_points(300, 4), generate_lattice_points(300)],
    ids=["clusters", "ties"],
)
def test_traversal_matches_brute_force(spark, any_sizing, points):
    selected_df = farthest_first(create_points_df(spark, points), 12).drop("features")
    assert_rows_equal(selected_df, naive.farthest_first_traversal(points, 12))


def test_traversal_stops_after_selecting_all_distinct_points(spark, any_sizing):
    points = generate_lattice_points(100, side=2)
    selected_df = farthest_first(create_points_df(spark, points), 9).drop("features")
    assert_rows_equal(selected_df, naive.farthest_first_traversal(points, 9))


def test_traversal_treats_distances_within_tolerance_as_ties(spark, any_sizing):
    padding_rows = [(f"m{n}", [n * 1e-4]) for n in range(100)]
    rows = [
        ("a", [0.0]),
        ("é", [0.1 + 0.2]),
        ("z", [-0.3]),
        ("n", [-0.15 - 1e-14]),
        *padding_rows,
    ]
    points_df = create_local_df(spark, rows, "point_id string, features array<double>")
    selected_df = farthest_first(points_df, 2, tolerance=1e-12)
    assert collect_sorted_rows(selected_df, "pick_order", "point_id", "weight") == [
        (1, "a", 103),
        (2, "z", 1),
    ]


def test_coresets_of_small_and_large_partitions_match_brute_force(spark, any_sizing):
    skewed_points = {
        4 * point_id: coords
        for point_id, coords in generate_clustered_points(
            150, seed=2, first_id=1000
        ).items()
    }
    points = {**generate_clustered_points(80), **skewed_points}
    expected = [
        (partition_id, order, point_id, points[point_id], weight)
        for partition_id in range(4)
        for order, point_id, _, weight in naive.farthest_first_traversal(
            {
                point_id: coords
                for point_id, coords in points.items()
                if point_id % 4 == partition_id
            },
            6,
        )
    ]
    assert_rows_equal(share_coresets(create_points_df(spark, points), 6, 4), expected)


@pytest.mark.parametrize("radius, alpha", [(0, 0), (2, 0), (1, 0.5), (9, 0)])
def test_greedy_cover_matches_brute_force(spark, any_sizing, radius, alpha):
    points, weights = with_unit_weights(generate_lattice_points(250))
    inner_radius = (1 + 2 * alpha) * radius
    outer_radius = (3 + 4 * alpha) * radius
    expected = enumerate(
        naive.greedy_cover(points, weights, 4, inner_radius, outer_radius), 1
    )
    centers_df = cover_greedily(
        create_points_df(spark, points), 4, radius, 2, alpha
    ).drop("features")
    assert_rows_equal(centers_df, [(order, *center) for order, center in expected])


def test_greedy_cover_prunes_most_ball_queries_on_dense_data(spark, monkeypatch):
    coords = np.random.default_rng(1).normal(size=(60_000, 2))
    n_queries = spark.sparkContext.accumulator(0)
    weigh_blocks = balls._weigh_blocks

    def spy_weigh_blocks(blocks, queries):
        n_queries.add(queries.num_rows)
        return weigh_blocks(blocks, queries)

    monkeypatch.setattr(balls, "_weigh_blocks", spy_weigh_blocks)
    points_df = create_points_df(spark, dict(enumerate(coords.tolist())))
    with session_settings(spark, {SHUFFLE_SETTING: 1}):
        centers_df = cover_greedily(points_df, 1, 0.7, 2).select(
            "point_id", "covered_weight"
        )
    reference_index = BlockedPointIndex(coords, np.ones(len(coords), np.int64))
    assert_rows_equal(centers_df, zip(*reference_index.cover(1, 0.7, 3 * 0.7)))
    assert 0 < n_queries.value < len(coords) / 2


@pytest.mark.parametrize(
    "scale", [1.0, 1e-162, 6e153], ids=["plain", "underflow", "overflow"]
)
def test_block_pruning_preserves_greedy_cover(spark, scale):
    rng = random.Random(4)
    points = {n: (rng.gauss() * scale, rng.gauss() * scale) for n in range(500)}
    weights = dict.fromkeys(points, 1)
    radius = 0.4 * scale
    expected = enumerate(naive.greedy_cover(points, weights, 3, radius, 3 * radius), 1)
    with session_settings(spark, {TASK_ROWS.setting: 64, SEARCH_ROWS.setting: 64}):
        centers_df = cover_greedily(create_points_df(spark, points), 3, radius, 2).drop(
            "features"
        )
        assert_rows_equal(centers_df, [(order, *center) for order, center in expected])


SMALL_SETS = {
    1: with_unit_weights({1: (5, 5, 5)}),
    2: with_unit_weights(dict.fromkeys(range(10, 19), (1, 1, 1))),
    3: ({20: (0, 0, 0), 21: (4, 0, 0)}, {20: 0, 21: 0}),
    4: with_unit_weights({30 + n: (n, 0, 0) for n in range(20)}),
    5: with_skewed_weights(generate_lattice_points(40, 3, first_id=100)),
    6: with_unit_weights({200 + n: (70.0**n, 0, 0) for n in range(8)}),
}
MIXED_SETS = {
    **SMALL_SETS,
    7: with_skewed_weights(
        {
            **generate_clustered_points(90, 3, first_id=1000),
            998: (0, 0, 0),
            999: (0.001, 0, 0),
        }
    ),
    8: with_unit_weights(generate_lattice_points(80, 2, first_id=2000)),
    9: with_unit_weights(dict.fromkeys(range(3000, 3060), (2.0,))),
    10: (
        generate_lattice_points(60, 3, first_id=4000),
        dict.fromkeys(range(4000, 4060), 0),
    ),
}


@pytest.mark.parametrize(
    "search", [SearchConfig(2, 2), SearchConfig(3, 0, alpha=2)], ids=str
)
def test_search_of_small_sets_matches_brute_force(spark, search):
    guesses_df = radius_guesses(
        create_weighted_points_df(spark, SMALL_SETS), search, ["set_id"]
    )
    assert_rows_equal(guesses_df, expected_guesses(SMALL_SETS, search))


def test_search_of_sets_exceeding_task_limit_matches_brute_force(spark, any_sizing):
    guesses_df = radius_guesses(
        create_weighted_points_df(spark, MIXED_SETS), SearchConfig(3, 4), ["set_id"]
    )
    assert_rows_equal(guesses_df, expected_guesses(MIXED_SETS, SearchConfig(3, 4)))


def test_skipping_infeasible_radii_preserves_solution(spark, tight_tasks):
    solutions_df = solve(
        create_weighted_points_df(spark, MIXED_SETS), SearchConfig(3, 4), ["set_id"]
    )
    guesses = expected_guesses(MIXED_SETS, SearchConfig(3, 4))
    assert_rows_equal(solutions_df, {guess[0]: guess for guess in guesses}.values())


def test_two_round_solver_matches_brute_force(spark, any_sizing):
    points = generate_clustered_points(400, 3, seed=5)
    k = 3
    z = 4
    n_partitions = 8
    coreset = [
        (point_id, weight)
        for partition_id in range(n_partitions)
        for _, point_id, _, weight in naive.farthest_first_traversal(
            {
                point_id: coords
                for point_id, coords in points.items()
                if point_id % n_partitions == partition_id
            },
            k + z + 1,
        )
    ]
    coreset_points = {
        index: points[point_id] for index, (point_id, _) in enumerate(coreset)
    }
    weights = {index: weight for index, (_, weight) in enumerate(coreset)}
    trace = naive.radius_search(
        coreset_points, weights, k, z, alpha=2, positive_start=True
    )
    radius, centers, _ = trace[-1]

    coresets_df = materialize(
        share_coresets(create_points_df(spark, points), k + z + 1, n_partitions)
    )
    solution_df = center_rows(
        solve_coresets(coresets_df, k, z, first_guess=InitialRadiusStrategy.POSITIVE)
    )
    assert_rows_equal(
        solution_df.select(
            "center_order", "center_id", "covered_weight", "final_radius", "guesses"
        ),
        [
            (n, coreset[c[0]][0], c[2], radius, len(trace))
            for n, c in enumerate(centers, 1)
        ],
    )


def test_two_round_objective_is_zero_when_optimum_is_zero(spark):
    points = {n: (float(n),) for n in range(5)}
    solution_df = solve_coresets(
        share_coresets(create_points_df(spark, points), 6, 2), k=2, z=3
    )
    centers = naive.select_points(
        points, [row.center_id for row in center_rows(solution_df).collect()]
    )
    assert naive.objective(points, centers, 3) == 0


@pytest.mark.parametrize("k, z, alpha", [(0, 1, 0), (1, -1, 0), (1, 1, float("nan"))])
def test_search_config_rejects_invalid_arguments(k, z, alpha):
    with pytest.raises(InvalidArgumentError):
        SearchConfig(k, z, alpha)
