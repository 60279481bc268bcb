"""Tests for capacitated assignment, silhouettes and blocked covering against brute force."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketcover.functions.coverings import BlockedPointIndex, DensePointIndex
from basketcover.functions.transport import solve_min_cost_flow
from basketcover.operators.centers import silhouettes
from basketcover.operators.centers.capacities import assign_within_capacity
from basketcover.operators.centers.guesses import SearchConfig
from basketcover.operators.centers.layouts import closure_impact
from basketcover.operators.centers.search import radius_guesses, solve
from tests import naive
from tests.support import (
    generate_clustered_points,
    generate_lattice_points,
    create_points_df,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "points",
    [
        generate_clustered_points(900, 3),
        generate_lattice_points(900),
        {0: (1.0,)},
        generate_lattice_points(400, 9),
    ],
)
def test_blocked_index_matches_dense_index(points):
    coords = np.asfortranarray(list(points.values()))
    weights = np.random.default_rng(0).choice([0, 1, 1, 2**40], len(coords))
    blocked_index = BlockedPointIndex(coords, weights)
    dense_index = DensePointIndex(coords, weights)
    assert blocked_index.closest_pair() == dense_index.closest_pair()
    for radius in (0.0, 0.3, 1.0, 5.0, math.inf):
        assert blocked_index.cover(6, radius, 3 * radius) == dense_index.cover(
            6, radius, 3 * radius
        )


def test_skipping_infeasible_radii_preserves_solution_for_large_set(spark):
    points_df = create_points_df(spark, generate_clustered_points(1500, 3))
    config = SearchConfig(4, 5)
    expected = radius_guesses(points_df, config).orderBy("guess_no").tail(1)
    assert solve(points_df, config).collect() == expected


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 30), st.integers(1, 6))
def test_min_cost_flow_matches_dual_bound(seed, n_classes, n_centers):
    rng = np.random.default_rng(seed)
    costs = rng.integers(9, size=(n_classes, n_centers)) / 7
    weights = rng.integers(1, 9, n_classes)
    capacity = math.ceil(weights.sum() / n_centers) + seed % 3
    flows, dual_prices = solve_min_cost_flow(costs, weights, capacity)
    assert flows.min() >= 0 and dual_prices.min() >= 0
    assert (flows.sum(axis=1) == weights).all() and flows.sum(axis=0).max() <= capacity
    dual_bound = (
        weights @ (costs + dual_prices).min(axis=1) - capacity * dual_prices.sum()
    )
    assert (flows * costs).sum() == pytest.approx(dual_bound)


@pytest.mark.parametrize("excess", [0.2, 1e-9])
@pytest.mark.parametrize(
    "points", [generate_lattice_points(45), generate_clustered_points(45, n_clusters=1)]
)
def test_assignment_respects_capacity_at_near_optimal_cost(spark, points, excess):
    centers = {7: (0.0, 0.0), 8: (0.0, 0.0), 9: (60.0, 5.0), 10: (-20.0, 70.0)}
    input_dfs = create_points_df(spark, points), create_points_df(
        spark, centers, "center_id"
    )
    rows = assign_within_capacity(*input_dfs, headroom=1.1, excess=excess).collect()
    assert sorted(row.point_id for row in rows) == sorted(points)
    assert max(Counter(row.center_id for row in rows).values()) <= 13
    unconstrained_cost = sum(
        naive.find_nearest_center(coords, centers)[0] for coords in points.values()
    )
    min_added_cost = naive.min_assignment_cost(points, centers, 13) - unconstrained_cost
    assert (
        sum(row.distance - row.nearest_distance for row in rows)
        <= (1 + excess) * min_added_cost + 1e-9
    )


def test_silhouette_estimates_converge_within_error_tolerance(
    spark, any_sizing, monkeypatch
):
    monkeypatch.setattr(silhouettes, "FIRST_CELLS", 8)
    points = {**generate_lattice_points(200), 900: (70.0, 70.0)}
    centers = {
        1: (2.0, 2.0),
        2: (15.0, 3.0),
        3: (9.0, 16.0),
        4: (70.0, 70.0),
        5: (-99.0, 0.0),
    }
    input_dfs = create_points_df(spark, points), create_points_df(
        spark, centers, "center_id"
    )
    rows = silhouettes.estimate_silhouettes(
        *input_dfs, z=5, dimension=2, error=0.005
    ).collect()
    exact_scores = naive.compute_silhouette_scores(points, centers, 5)
    expected = {
        center: pytest.approx(exact_scores[center], abs=0.005)
        for center in exact_scores
    }
    assert {row.center_id: row[1:] for row in rows} == expected


def test_closing_duplicate_center_adds_no_distance_despite_overflow(spark):
    points_df = create_points_df(spark, {0: (1e200, 0)})
    duplicate_centers = {1: (0, 0), 2: (0, 0)}
    impact_df = closure_impact(
        points_df, create_points_df(spark, duplicate_centers, "center_id"), 0
    )
    assert collect_sorted_rows(impact_df, "added_distance") == [(0.0,)] * 2
