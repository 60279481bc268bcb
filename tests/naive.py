"""Brute-force reference implementations of the point algorithms, in plain Python on ``{id: coordinates}``."""

import math
from collections import Counter
from itertools import combinations

import numpy as np


def distance(a, b):
    total = 0.0
    for x, y in zip(a, b, strict=True):
        total += (x - y) * (x - y)
    return math.sqrt(total)


def find_nearest_center(coords, centers):
    """Return ``(distance, center_id)`` for the nearest center."""
    return min(
        (distance(coords, center), center_id) for center_id, center in centers.items()
    )


def rank_by_distance(points, centers):
    """Return ``(point_id, nearest_center_id, distance)`` rows sorted by descending distance."""
    rows = [
        (point_id, *reversed(find_nearest_center(coords, centers)))
        for point_id, coords in points.items()
    ]
    return sorted(rows, key=lambda row: (-row[2], row[0]))


def objective(points, centers, z):
    return rank_by_distance(points, centers)[z][2] if len(points) > z else None


def select_points(points, point_ids):
    return {point_id: points[point_id] for point_id in point_ids}


def compute_optimal_objective(points, k, z):
    """Return the minimum objective over all choices of k points as centers."""
    coords = np.array(list(points.values()))
    distance_matrix = np.linalg.norm(coords[:, None] - coords, axis=2)
    candidates = combinations(range(len(coords)), min(k, len(coords)))
    return min(
        np.sort(distance_matrix[list(indices)].min(axis=0))[-z - 1]
        for indices in candidates
    )


def farthest_first_traversal(points, size):
    """Return ``(order, point_id, radius, weight)`` for each selected center."""
    selected, radii, next_id = {}, [], min(points)
    while len(selected) < size and radii[-1:] != [0]:
        selected[len(selected) + 1] = next_id
        ranking = rank_by_distance(
            points, {order: points[point_id] for order, point_id in selected.items()}
        )
        next_id, _, radius = ranking[0]
        radii.append(radius)
    weights = Counter(order for _, order, _ in ranking)
    return [
        (order, point_id, radii[order - 1], weights[order])
        for order, point_id in selected.items()
    ]


def greedy_cover(points, weights, k, ball_radius, cover_radius):
    """Return ``(point_id, ball_weight, covered_weight, uncovered_weight)`` for each center."""
    uncovered, centers = dict(weights), []

    def find_uncovered_within(center, radius):
        return [
            point_id
            for point_id in uncovered
            if distance(points[center], points[point_id]) <= radius
        ]

    def compute_ball_weight(center):
        return sum(
            uncovered[point_id]
            for point_id in find_uncovered_within(center, ball_radius)
        )

    while len(centers) < k and sum(uncovered.values()):
        center = max(sorted(points), key=compute_ball_weight)
        ball_weight = compute_ball_weight(center)
        covered_weight = sum(
            uncovered.pop(point_id)
            for point_id in find_uncovered_within(center, cover_radius)
        )
        centers.append((center, ball_weight, covered_weight, sum(uncovered.values())))
    return centers


def radius_search(points, weights, k, z, alpha=0, positive_start=False):
    """Return ``(radius, centers, uncovered_weight)`` for each radius guess."""

    def pairwise_distances(point_ids):
        return [distance(points[a], points[b]) for a, b in combinations(point_ids, 2)]

    initial_distances = pairwise_distances(sorted(points)[: k + z + 1])
    radius = (
        min(
            filter(None, initial_distances) if positive_start else initial_distances,
            default=0.0,
        )
        / 2
    )
    trace = []
    while True:
        ball_radius = (1 + 2 * alpha) * radius
        cover_radius = (3 + 4 * alpha) * radius
        centers = greedy_cover(points, weights, k, ball_radius, cover_radius)
        trace.append((radius, centers, centers[-1][3] if centers else 0))
        if trace[-1][2] <= z:
            return trace
        radius = 2 * radius or min(filter(None, pairwise_distances(points))) / 2


def max_coverage(sets, count):
    """Greedily select sets from ``{name: members}`` and return ``(name, marginal_gain)`` for each."""
    covered, selected = set(), []
    while len(selected) < count and any(members - covered for members in sets.values()):
        best = max(sorted(sets), key=lambda name: len(sets[name] - covered))
        selected.append((best, len(sets[best] - covered)))
        covered |= sets[best]
    return selected


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def compute_silhouette_scores(points, centers, z):
    """Return the inlier count and mean silhouette score for each center that has inliers."""
    clusters = {}
    for point_id, center, _ in rank_by_distance(points, centers)[z:]:
        clusters.setdefault(center, []).append(points[point_id])

    def silhouette(coords, center):
        distance_sums = {
            c: sum(distance(coords, other) for other in members)
            for c, members in clusters.items()
        }
        if len(clusters) == 1 or len(clusters[center]) == 1:
            return 0
        a = distance_sums.pop(center) / (len(clusters[center]) - 1)
        b = min(total / len(clusters[c]) for c, total in distance_sums.items())
        return (b - a) / max(a, b)

    return {
        center: (
            len(members),
            sum(silhouette(coords, center) for coords in members) / len(members),
        )
        for center, members in clusters.items()
    }


def min_assignment_cost(points, centers, capacity):
    """Return the minimum total distance with at most ``capacity`` points assigned to each center."""
    costs = {(0,) * len(centers): 0.0}
    for coords in points.values():
        previous_costs, costs = costs, {}
        for loads, total in previous_costs.items():
            for n, center in enumerate(centers.values()):
                if loads[n] < capacity:
                    next_loads = (*loads[:n], loads[n] + 1, *loads[n + 1 :])
                    costs[next_loads] = min(
                        costs.get(next_loads, math.inf),
                        total + distance(coords, center),
                    )
    return min(costs.values())
