"""Tests for center layouts: point assignment, objectives and reports not expressible in SQL."""

from statistics import fmean

import pytest
from pyspark.sql import functions as F

from basketcover import limits
from basketcover.operators.centers import assignment, layouts
from basketcover.operators.centers.assignment import assign_nearest_center
from basketcover.operators.centers.means import refit_trimmed
from basketcover.operators.centers.objective import label_points, score
from basketcover.runtime import session_settings, union_all
from tests import naive
from tests.support import (
    assert_rows_equal,
    generate_clustered_points,
    generate_lattice_points,
    create_points_df,
)

POINTS = generate_lattice_points(200)
CENTERS = generate_lattice_points(70, seed=1, first_id=500)


@pytest.fixture
def points(spark):
    return create_points_df(spark, POINTS)


@pytest.fixture
def centers(spark):
    return create_points_df(spark, CENTERS, "center_id")


def test_nearest_and_second_nearest_center(points, centers, any_sizing):
    expected = []
    for point_id, coords in POINTS.items():
        nearest, second_nearest, *_ = sorted(
            (naive.distance(coords, c), n) for n, c in CENTERS.items()
        )
        expected.append((point_id, nearest[1], nearest[0], second_nearest[0]))
    assert_rows_equal(assign_nearest_center(points, centers, second=True), expected)


@pytest.fixture
def tiled_centers(spark, tight_tasks):
    with session_settings(spark, {limits.BROADCAST_ROWS.setting: 100}):
        yield


def test_tiled_assignment_handles_multiple_layouts_and_dimensions(spark, tiled_centers):
    point_dfs, center_dfs, expected = [], [], []
    for dimension in (2, 3):
        point_coords = generate_lattice_points(60, dimension, seed=dimension)
        extra_columns = {"size": F.lit(dimension), "radius": F.lit("kept")}
        point_dfs.append(
            create_points_df(spark, point_coords).withColumns(extra_columns)
        )
        for layout_id, n_centers in enumerate([1, 90]):
            center_coords = generate_lattice_points(
                n_centers, dimension, seed=layout_id, first_id=500
            )
            extra_columns = {"size": F.lit(dimension), "tile": F.lit(layout_id)}
            center_dfs.append(
                create_points_df(spark, center_coords, "center_id").withColumns(
                    extra_columns
                )
            )
            for point_id, center_id, distance in naive.rank_by_distance(
                point_coords, center_coords
            ):
                expected.append(
                    (dimension, point_id, "kept", layout_id, center_id, distance)
                )
    assigned_df = assign_nearest_center(
        union_all(point_dfs), union_all(center_dfs), ["size"], ["tile"], ["radius"]
    )
    assert assigned_df.columns == [
        "size",
        "point_id",
        "radius",
        "tile",
        "center_id",
        "distance",
    ]
    assert_rows_equal(assigned_df, expected)


def test_tiled_assignment_prunes_most_tiles_per_point(
    spark, tiled_centers, monkeypatch
):
    point_coords = generate_lattice_points(300, side=1000)
    center_coords = generate_lattice_points(1200, side=1000, seed=1)
    select_best = assignment._best_offers
    candidate_counts = []

    def spy_select_best(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return select_best(candidates_df, *args)

    monkeypatch.setattr(assignment, "_best_offers", spy_select_best)
    assigned_df = assign_nearest_center(
        create_points_df(spark, point_coords),
        create_points_df(spark, center_coords, "center_id"),
    )
    assert_rows_equal(assigned_df, naive.rank_by_distance(point_coords, center_coords))
    assert candidate_counts[0] < 2 * len(point_coords)


@pytest.mark.parametrize("z", [0, 17, 500])
def test_labels_exactly_z_farthest_points_as_outliers(points, centers, any_sizing, z):
    ranking = enumerate(naive.rank_by_distance(POINTS, CENTERS))
    assert_rows_equal(
        label_points(points, centers, z), [(*row, rank < z) for rank, row in ranking]
    )


def test_objective_has_no_upper_limit(spark):
    points_df = create_points_df(spark, {1: (0, 0), 2: (300, 400), 3: (3000, 4000)})
    origin_df = create_points_df(spark, {1: (0, 0)}, "center_id")
    assert [score(points_df, origin_df, z).first().objective for z in (0, 1, 3)] == [
        5000,
        500,
        None,
    ]


def test_closure_impact_matches_brute_force(points, centers, any_sizing):
    baseline = naive.rank_by_distance(POINTS, CENTERS)
    expected = []
    for closed_id in CENTERS:
        reassigned = naive.rank_by_distance(
            POINTS, naive.select_points(CENTERS, CENTERS.keys() - {closed_id})
        )
        added_distance = sum(distance for _, _, distance in reassigned) - sum(
            distance for _, _, distance in baseline
        )
        expected.append(
            (
                closed_id,
                sum(row[1] == closed_id for row in baseline),
                added_distance,
                reassigned[6][2],
            )
        )
    assert_rows_equal(layouts.closure_impact(points, centers, 6), expected)


def test_closure_impact_is_empty_for_single_center(points, centers):
    assert layouts.closure_impact(points, centers.limit(1), 0).isEmpty()


@pytest.mark.parametrize("radius, count", [(3, 5), (15, 9)])
def test_site_selection_matches_brute_force(points, centers, any_sizing, radius, count):
    coverage = {
        site_id: {
            point_id
            for point_id, coords in POINTS.items()
            if naive.distance(coords, site_coords) <= radius
        }
        for site_id, site_coords in CENTERS.items()
    }
    selected_sites = naive.max_coverage(coverage, count)
    expected = [
        (
            order,
            site_id,
            gain,
            len(POINTS) - sum(gain for _, gain in selected_sites[:order]),
        )
        for order, (site_id, gain) in enumerate(selected_sites, 1)
    ]
    assert_rows_equal(layouts.choose_sites(points, centers, radius, count), expected)


def test_trimmed_means_match_brute_force(spark, any_sizing):
    point_coords = generate_clustered_points(150)
    centroids = {1: (-30.0, -30.0), 2: (30.0, 30.0), 3: (30.0, 30.0), 4: (0.0, 1e5)}
    initial_centers_df = create_points_df(spark, centroids, "center_id")
    for _ in range(3):
        inliers = naive.rank_by_distance(point_coords, centroids)[4:]
        clusters = {
            c: [
                point_coords[point_id]
                for point_id, center_id, _ in inliers
                if center_id == c
            ]
            for c in centroids
        }
        centroids = {
            c: tuple(map(fmean, zip(*clusters[c]))) or centroids[c] for c in centroids
        }
    refitted_df = refit_trimmed(
        create_points_df(spark, point_coords),
        initial_centers_df,
        z=4,
        passes=3,
        dimension=2,
    )
    assert_rows_equal(
        refitted_df, [(c, centroids[c], len(clusters[c])) for c in centroids]
    )


def test_estimated_objectives_are_within_rank_tolerance(spark):
    points_df = spark.range(30_000).selectExpr(
        "id AS point_id", "array(double(id)) AS features"
    )
    origin_df = create_points_df(spark, {1: (0,)}, "center_id").withColumn(
        "layout_name", F.lit("origin")
    )
    rows = layouts.estimate_layouts(points_df, origin_df, [1, 50]).collect()
    assert [(row.n_points, row.z) for row in rows] == [(30_000, 300), (30_000, 15_000)]
    for row in rows:
        assert row.objective_estimate == pytest.approx(29_999 - row.z, abs=30)
