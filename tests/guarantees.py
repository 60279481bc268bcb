"""Invariants for plans with no unique correct result, checked in plain Python on dirty data."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

from pytest import approx

from tests import naive
from tests.plain_results import (
    DATED_PURCHASES,
    INVOICES,
    LAYOUTS,
    FEATURE_POINTS,
    PICKUPS,
    PURCHASES,
    TABLES,
    WEIGHTED_SETS,
    WEIGHTS,
    get_distinct_customers,
    group_by_product,
    group_by,
    layout,
    month_of,
    find_neighbours,
    parse_points,
)

GUARANTEES = {}

PICKUP_DATES = {
    point_id: ts.date()
    for point_id, _, ts in TABLES["pickups"]
    if ts and point_id in PICKUPS
}


def guarantee(function):
    GUARANTEES[function.__name__] = function
    return function


def assert_objective_matches(row, points, k, z):
    assert row.n_points == len(points)
    assert 1 <= len(set(row.center_ids)) == len(row.center_ids) <= k
    assert row.objective == naive.objective(
        points, naive.select_points(points, row.center_ids), z
    )


def assert_outlier_labels(rows, points, k, z):
    centers = naive.select_points(points, {row[1] for row in rows})
    assert len(centers) == k
    assert {row[0]: row.distance for row in rows} == approx(
        {
            point_id: naive.find_nearest_center(point, centers)[0]
            for point_id, point in points.items()
        }
    )
    farthest_first = sorted(rows, key=lambda row: (-row.distance, row[0]))
    assert [row.is_outlier for row in farthest_first] == [
        rank < z for rank in range(len(rows))
    ]


@guarantee
def cluster_with_outliers(rows):
    assert_outlier_labels(rows, PICKUPS, 10, 100)


@guarantee
def customer_segments_with_outliers(rows):
    features = {
        customer_id: (
            len(group_by_product(group)),
            len({r[0] for r in group}),
            sum(r.quantity for r in group),
        )
        for customer_id, group in group_by(
            PURCHASES, lambda row: row.customer_id
        ).items()
    }
    means = [sum(column) / len(features) for column in zip(*features.values())]
    points = {
        customer_id: [x / mean for x, mean in zip(vector, means)]
        for customer_id, vector in features.items()
    }
    assert_outlier_labels(rows, points, 10, 10)


@guarantee
def daily_kcenter_outliers(rows):
    ids_by_date = group_by(PICKUP_DATES, PICKUP_DATES.get)
    assert {row.pickup_date for row in rows} == set(ids_by_date)
    assert max(len(row.center_ids) for row in rows) == 6
    for row in rows:
        assert_objective_matches(
            row, naive.select_points(PICKUPS, ids_by_date[row.pickup_date]), 6, 3
        )


@guarantee
def stream_recent_kcenter(rows):
    (row,), end = rows, max(PICKUP_DATES.values())
    assert (row.window_end, len(row.center_ids)) == (end, 6)
    assert_objective_matches(
        row,
        {i: PICKUPS[i] for i in PICKUP_DATES if PICKUP_DATES[i] > end - timedelta(7)},
        6,
        10,
    )


@guarantee
def daily_center_drift(rows):
    assert {row.pickup_date: row.n_points for row in rows} == Counter(
        PICKUP_DATES.values()
    )
    assert [row.pickup_date for row in rows if row.stale_objective is None] == [
        min(PICKUP_DATES.values())
    ]


@guarantee
def kcenter_outlier_share(rows):
    (row,), z = rows, len(FEATURE_POINTS) // 100
    assert (row.z, len(row.center_ids)) == (z, 12)
    assert_objective_matches(row, FEATURE_POINTS, 12, 2 * z)


@guarantee
def kcenter_settings_sweep(rows):
    assert {row[:3] for row in rows} == set(product((10, 14), (25, 50), (16, 64)))
    for row in rows:
        assert_objective_matches(row, FEATURE_POINTS, row.k, row.z)
        assert (
            len(row.center_ids)
            <= row.coreset_size
            <= (row.k + row.z + 1) * row.n_shares
        )


@guarantee
def center_count_curve(rows):
    assert sorted(row.k for row in rows) == list(range(2, 21, 2))
    for row in rows:
        centers = naive.select_points(FEATURE_POINTS, row.center_ids)
        assert row.objective == naive.objective(FEATURE_POINTS, centers, 50)
        assert row.lower_bound <= row.objective <= 6 * row.lower_bound


@guarantee
def coreset_size_curve(rows):
    sizes, counts, distances = zip(*sorted(rows))
    assert sizes == (16, 32, 64, 128, 256)
    assert list(counts) == sorted(counts) and list(distances) == sorted(
        distances, reverse=True
    )


@guarantee
def two_round_kcenter_job(rows):
    rows_by_file = group_by(TABLES["point_text"], lambda row: row[1])
    points = {
        name: parse_points((n, line) for n, _, line in group)
        for name, group in rows_by_file.items()
    }
    assert {row.file_name for row in rows} == {name for name in points if points[name]}
    for row in rows:
        assert_objective_matches(row, points[row.file_name], 10, 50)
        assert row.initial_radius in (0, row.final_radius / 2 ** (row.guesses - 1))


@guarantee
def kcenter_scaling_study(rows):
    assert sorted(row[2:5] for row in rows) == [
        (10, 50, n_partitions) for n_partitions in (8, 32, 128)
    ]


@guarantee
def solver_accuracy_comparison(rows):
    for row in rows:
        assert row.coreset_size <= 4 * 7
        assert row.objective_ratio is None or row.objective_ratio <= 24


@guarantee
def objective_lower_bound(rows):
    (row,) = rows
    witnesses = [FEATURE_POINTS[point_id] for point_id in set(row.witness_ids)]
    assert (row.n_points, len(witnesses)) == (len(FEATURE_POINTS), 61)
    assert (
        row.lower_bound
        == min(naive.distance(*pair) for pair in combinations(witnesses, 2)) / 2
    )


@guarantee
def coreset_compaction(rows):
    total_weight = sum(
        WEIGHTS[point_id] for points in WEIGHTED_SETS.values() for point_id in points
    )
    assert len(rows) <= 200 and sum(row.weight for row in rows) == total_weight
    assert max(row.radius for row in rows) == 0


@guarantee
def stream_coreset(rows):
    assert len(rows) <= 200 and sum(row.weight for row in rows) == len(FEATURE_POINTS)
    for point in FEATURE_POINTS.values():
        assert any(
            naive.distance(point, FEATURE_POINTS[row.point_id]) <= row.reach
            for row in rows
        )


@guarantee
def kmeans_baseline(rows):
    centroids = {row.cluster_no: row.centroid for row in rows}
    clusters = group_by(
        naive.rank_by_distance(FEATURE_POINTS, centroids), lambda row: row[1]
    )
    assert sorted(centroids) == list(range(1, 11))
    for row in rows:
        distances = [distance for *_, distance in clusters[row.cluster_no]]
        assert (row.n_points, row.squared_error) == approx(
            (len(distances), math.sumprod(distances, distances))
        )
        assert row.objective == naive.objective(FEATURE_POINTS, centroids, 50)


@guarantee
def density_outlier_model(rows):
    assert {row.point_id for row in rows} == set(FEATURE_POINTS)
    assert sum(row.is_outlier for row in rows) == 50
    assert all(math.isfinite(row.outlier_score) for row in rows)


@guarantee
def cluster_enclosing_balls(rows):
    inliers = naive.rank_by_distance(FEATURE_POINTS, layout("prototypes", 8))[50:]
    clusters = group_by(inliers, lambda row: row[1])
    assert dict(row[:2] for row in rows) == {
        center_id: len(members) for center_id, members in clusters.items()
    }
    for row in rows:
        distances = [
            naive.distance(FEATURE_POINTS[point_id], row.ball_center)
            for point_id, *_ in clusters[row[0]]
        ]
        assert (
            row.radius_after
            == max(distances)
            <= row.radius_before
            == clusters[row[0]][0][2]
        )


@guarantee
def cluster_silhouettes(rows):
    exact = naive.compute_silhouette_scores(PICKUPS, LAYOUTS["current"], 100)
    assert {row[0]: row[1:] for row in rows} == {
        c: approx(exact[c], abs=0.01) for c in exact
    }


@guarantee
def capacitated_assignment(rows):
    centers = LAYOUTS["current"]
    assert {row.point_id for row in rows} == set(PICKUPS)
    cluster_sizes = Counter(row.center_id for row in rows)
    assert max(cluster_sizes.values()) == math.ceil(1.5 * len(PICKUPS) / len(centers))
    for row in rows:
        assert row.distance == naive.distance(
            PICKUPS[row.point_id], centers[row.center_id]
        )
        assert (
            row.nearest_distance
            == naive.find_nearest_center(PICKUPS[row.point_id], centers)[0]
        )


@guarantee
def radius_net(rows):
    centers = naive.select_points(PICKUPS, {row.center_point_id for row in rows})
    assert all(
        naive.distance(*pair) > 0.00205 for pair in combinations(centers.values(), 2)
    )
    assert {row.point_id for row in rows} == set(PICKUPS)
    for point_id, center_id, distance in rows:
        assert (
            distance == naive.distance(PICKUPS[point_id], centers[center_id]) <= 0.00205
        )


@guarantee
def approx_ball_weights(rows):
    assert {row.point_id for row in rows} == set(PICKUPS)
    for point_id, estimate in rows:
        min_count, max_count = (
            len(find_neighbours(PICKUPS, PICKUPS[point_id], r)) for r in (0.009, 0.011)
        )
        assert min_count <= estimate <= max_count


@guarantee
def approx_nearest_neighbor(rows):
    n_within_tolerance = 0
    for point_id, neighbour_id, distance in rows:
        other_points = naive.select_points(
            FEATURE_POINTS, FEATURE_POINTS.keys() - {point_id}
        )
        assert distance == naive.distance(
            FEATURE_POINTS[point_id], other_points[neighbour_id]
        )
        n_within_tolerance += (
            distance
            <= 1.2
            * naive.find_nearest_center(FEATURE_POINTS[point_id], other_points)[0]
        )
    assert n_within_tolerance >= 0.9 * len(FEATURE_POINTS)


@guarantee
def approx_trimmed_radius(rows):
    assert {row[:2] for row in rows} == set(product(LAYOUTS, (1, 5, 10, 50)))
    for row in rows:
        distances = [
            distance
            for *_, distance in naive.rank_by_distance(
                PICKUPS, LAYOUTS[row.layout_name]
            )
        ]
        assert row.z == len(distances) * row.outlier_percent // 100
        assert (
            distances[row.z + 2]
            <= row.objective_estimate
            <= distances[max(0, row.z - 2)]
        )


@guarantee
def approx_popularity(rows):
    products = group_by_product(PURCHASES).items()
    expected = {
        product_id: (len(group), approx(len(get_distinct_customers(group)), abs=2))
        for product_id, group in products
    }
    assert {row.product_id: row[1:] for row in rows} == expected


@guarantee
def popularity_summary_rollup(rows):
    def product_quarter_key(row):
        return row.product_id, month_of(row).replace(
            month=(row.invoice_ts.month - 1) // 3 * 3 + 1
        )

    assert {row[:2]: row[2:] for row in rows} == {
        key: (
            len(set(map(month_of, group))),
            approx(len(get_distinct_customers(group)), abs=2),
        )
        for key, group in group_by(DATED_PURCHASES, product_quarter_key).items()
    }


@guarantee
def heavy_products(rows):
    counts = Counter(row.product_id for row in INVOICES if row.product_id is not None)
    required, allowed = (
        {p for p in counts if counts[p] >= s * counts.total()} for s in (0.005, 0.004)
    )
    assert required <= {row.product_id for row in rows} <= allowed
    assert all(row[1:] == (counts[row.product_id], counts.total()) for row in rows)


@guarantee
def popularity_forecast(rows):
    history = group_by_product(
        row for row in DATED_PURCHASES if month_of(row) < date(2023, 9, 1)
    )
    august_popularity = {
        p: len(get_distinct_customers(group_by(group, month_of)[date(2023, 8, 1)]))
        for p, group in history.items()
    }
    assert {row.product_id: row.last_popularity for row in rows} == august_popularity
    assert all(0 <= row.forecast < math.inf for row in rows)


@guarantee
def product_recommendations(rows):
    history = [row for row in DATED_PURCHASES if month_of(row) < date(2023, 10, 1)]
    assert {row[:2] for row in rows} == set(
        product(get_distinct_customers(history), range(1, 6))
    )
    assert not {(r.customer_id, r.product_id) for r in rows} & {
        (r[6], r[1]) for r in history
    }


@guarantee
def dense_spots(rows):
    core_ids = {
        point_id
        for point_id, point in PICKUPS.items()
        if len(find_neighbours(PICKUPS, point, 0.00025)) >= 5
    }
    assert {row.point_id for row in rows} == core_ids
