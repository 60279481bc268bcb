"""Test approximate solvers against their guarantees, since they have no single expected result."""

import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from basketcover import limits
from basketcover.operators.centers import coresets, means
from basketcover.operators.centers.density import fit_mixture, score_by_density
from basketcover.operators.centers.enclosing import refine_cluster_centers
from basketcover.operators.centers.summaries import summarize
from basketcover.runtime import session_settings
from tests import naive
from tests.support import (
    assert_rows_equal,
    generate_clustered_points,
    create_points_df,
    collect_sorted_rows,
    create_weighted_points_df,
)


def compute_center_loads(points, weights, center_ids):
    assignments = naive.rank_by_distance(
        points, naive.select_points(points, center_ids)
    )
    clusters = {
        center_id: [
            (point_id, dist)
            for point_id, nearest_id, dist in assignments
            if nearest_id == center_id
        ]
        for center_id in center_ids
    }
    return [
        (
            center_id,
            sum(weights[point_id] for point_id, _ in rows),
            max(dist for _, dist in rows),
        )
        for center_id, rows in clusters.items()
    ]


def test_summary_preserves_total_weight_and_covers_all_points(spark, tight_tasks):
    points = generate_clustered_points(600, 3)
    summary = summarize(create_points_df(spark, points), 7).collect()
    assert len(summary) <= 30
    assert sum(row.weight for row in summary) == len(points)
    for coords in points.values():
        assert any(
            naive.distance(coords, row.features) <= row.reach + 1e-9 for row in summary
        )


def assert_approximation_bounds(points, centers, k, z, factor):
    selected = naive.select_points(points, [center.center_id for center in centers])
    lower = centers[0].lower_bound
    upper = centers[0].upper_bound
    assert 1 <= len(set(selected.values())) == len(centers) <= k
    assert lower <= naive.compute_optimal_objective(points, k, z)
    assert naive.objective(points, selected, z) <= upper <= factor * lower


def test_compaction_preserves_exact_weights_and_is_4_approximation(spark, any_sizing):
    points = generate_clustered_points(100, 3, n_clusters=2, n_far=0)
    weights = {point_id: 2**53 + point_id for point_id in points}
    coreset_df = coresets.build_coreset(
        create_weighted_points_df(spark, {0: (points, weights)}), 2
    )
    rows = collect_sorted_rows(coreset_df)
    assert_rows_equal(
        coreset_df,
        compute_center_loads(points, weights, [point_id for point_id, _, _ in rows]),
    )
    assert max(radius for _, _, radius in rows) <= 4 * naive.compute_optimal_objective(
        points, 2, 0
    )


def test_compaction_recovers_from_incomplete_summary(spark, monkeypatch):
    points = {**{n: (n / 10, 0.0) for n in range(5)}, 5: (100.0, 0.0)}
    monkeypatch.setattr(
        coresets, "summarize", lambda df, size: summarize(df.limit(5), size)
    )
    assert_rows_equal(
        coresets.build_coreset(create_points_df(spark, points), 2),
        [(0, 5, 0.4), (5, 1, 0.0)],
    )


def test_lower_bound_is_valid_and_within_factor_4_of_best_bound(spark, any_sizing):
    points = generate_clustered_points(45, n_far=1)
    row = coresets.certify_lower_bound(create_points_df(spark, points), 1, 1).first()

    def compute_bound(point_ids):
        return (
            min(
                naive.distance(points[a], points[b])
                for a, b in combinations(point_ids, 2)
            )
            / 2
        )

    assert (row.n_points, len(set(row.witness_ids))) == (45, 3)
    assert (
        row.lower_bound
        == compute_bound(row.witness_ids)
        <= naive.compute_optimal_objective(points, 1, 1)
    )
    assert row.lower_bound >= max(map(compute_bound, combinations(points, 3))) / 4


@pytest.mark.parametrize("count, witnesses", [(0, []), (3, []), (9, [0, 1, 2, 3])])
def test_lower_bound_is_zero_with_too_few_distinct_points(spark, count, witnesses):
    points_df = create_points_df(spark, {n: (n % 3,) for n in range(count)})
    assert_rows_equal(
        coresets.certify_lower_bound(points_df, 2, 1), [(count, witnesses, 0.0)]
    )


def test_enclosing_balls_approximate_known_spheres(spark, any_sizing):
    directions = np.random.default_rng(0).normal(size=(300, 3))
    unit_vectors = directions / np.linalg.norm(directions, axis=1, keepdims=True)
    all_coords = [
        *unit_vectors,
        *-unit_vectors,
        *(100 + 5 * unit_vectors),
        *(100 - 5 * unit_vectors),
        (-50, 0, 0),
        (0, 900, 0),
    ]
    points = dict(enumerate(map(tuple, all_coords)))
    centers = {1: (3, 1, 0), 2: (100, 100, 100), 3: (-60, 0, 0), 4: (0, -5000, 0)}
    centers_df = create_points_df(spark, centers, "center_id")
    balls = collect_sorted_rows(
        refine_cluster_centers(
            create_points_df(spark, points), centers_df, 1, 3, excess=0.02
        )
    )
    inliers = naive.rank_by_distance(points, centers)[1:]
    for (
        center_id,
        n_inliers,
        radius_before,
        ball_center,
        radius_after,
    ), optimal_radius in zip(balls, [1, 5, 0], strict=True):
        members = [
            points[point_id]
            for point_id, nearest_id, _ in inliers
            if nearest_id == center_id
        ]
        assert n_inliers == len(members)
        assert radius_before == max(
            naive.distance(coords, centers[center_id]) for coords in members
        )
        assert radius_after == max(
            naive.distance(coords, ball_center) for coords in members
        )
        assert radius_after <= min(radius_before, 1.02 * optimal_radius + 1e-12)


def assert_consistent_means(points, rows, z):
    centroids = {row.cluster_no: row.centroid for row in rows}
    assignments = naive.rank_by_distance(points, centroids)
    assert sorted(centroids) == list(range(1, len(rows) + 1))
    for row in rows:
        distances = [
            dist for _, nearest_id, dist in assignments if nearest_id == row.cluster_no
        ]
        assert row.n_points == len(distances) > 0
        assert row.squared_error == pytest.approx(
            sum(dist * dist for dist in distances)
        )
        assert row.objective == naive.objective(points, centroids, z)


def test_kmeans_recovers_synthetic_clusters(spark, any_sizing):
    points = generate_clustered_points(500, 3, n_far=2)
    rows = means.means_baseline(create_points_df(spark, points), 6, 5, 3).collect()
    assert_consistent_means(points, rows, 5)
    assert len(rows) == 6
    assert sum(row.squared_error for row in rows) < 1.2 * 3 * len(points)


def test_kmeans_handles_fewer_distinct_points_than_centroids(spark):
    points = {n: (0.1 * (n % 3), 0.7) for n in range(30)}
    rows = means.means_baseline(create_points_df(spark, points), 5, 50, 2).collect()
    assert_consistent_means(points, rows, 50)
    assert [row.squared_error for row in rows] == [0, 0, 0]


def test_kmeans_reseeds_empty_clusters(spark, monkeypatch):
    points = generate_clustered_points(120, n_far=0)
    seeds_df = create_points_df(
        spark, {0: (0, 0), 1: (1e6, 0), 2: (0, 1e6)}, "center_id"
    )
    monkeypatch.setattr(means, "seed_means", lambda *_: seeds_df)
    rows = means.means_baseline(create_points_df(spark, points), 3, 0, 2).collect()
    assert_consistent_means(points, rows, 0)
    assert len(rows) == 3


@pytest.mark.parametrize("farthest", [500.0, 1e300])
def test_density_model_scores_injected_outliers_highest(spark, farthest):
    rng = random.Random(4)
    outliers = {9000 + n: [rng.uniform(100, 400) for _ in range(3)] for n in range(6)}
    outliers[9000][0] = farthest
    points_df = create_points_df(
        spark, {**generate_clustered_points(900, 3, n_far=0), **outliers}
    )
    with session_settings(spark, {limits.BATCH_ROWS.setting: 100}):
        model = fit_mixture(points_df, 12, 3)
    scored = score_by_density(points_df, model).orderBy("outlier_score").collect()
    assert len(scored) == 906
    assert {row.point_id for row in scored[-6:] if row.is_unusual} == set(outliers)
    assert sum(row.is_unusual for row in scored) < 15
