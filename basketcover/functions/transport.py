"""Task-local min-cost flow from weighted classes to a few centers of equal capacity."""

import numpy as np


def solve_min_cost_flow(
    costs: np.ndarray, weights: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class-to-center flows and the centers' dual prices, which certify optimality.

    Each class starts at its lowest-cost center. Excess load is then routed along shortest
    augmenting paths to centers with spare capacity. Prices are raised so that all flow stays at
    centers that minimise cost plus price.
    """
    flows = np.zeros(costs.shape, np.int64)
    prices = np.zeros(costs.shape[1])
    flows[np.arange(len(costs)), costs.argmin(axis=1)] = weights
    while (loads := flows.sum(axis=0)).max() > capacity:
        source = int(loads.argmax())
        has_capacity = loads < capacity
        target, distances, predecessors, edge_classes = _shortest_path(
            costs, prices, flows, source, has_capacity
        )
        prices += np.maximum(distances[target] - distances, 0)
        path, center = [], target
        while center != source:
            path.append((edge_classes[center], predecessors[center], center))
            center = predecessors[center]
        rows, from_centers, to_centers = map(list, zip(*path, strict=True))
        amount = min(
            loads[source] - capacity,
            capacity - loads[target],
            *flows[rows, from_centers],
        )
        flows[rows, from_centers] -= amount
        flows[rows, to_centers] += amount
    return flows, prices


def _shortest_path(
    costs: np.ndarray,
    prices: np.ndarray,
    flows: np.ndarray,
    source: int,
    has_capacity: np.ndarray,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Find the nearest center with spare capacity using Dijkstra's algorithm.

    Return that center, plus each center's distance, predecessor and the class reassigned to it.
    """
    distances = np.full(len(prices), np.inf)
    unvisited = np.ones(len(prices), bool)
    predecessors, edge_classes = np.zeros((2, len(prices)), np.int64)
    center, distances[source] = source, 0.0
    while not has_capacity[center]:
        unvisited[center], rows = False, np.flatnonzero(flows[:, center])
        adjusted_costs = costs[rows] + prices
        reduced_costs = np.maximum(adjusted_costs - adjusted_costs[:, center, None], 0)
        shorter = unvisited & (
            distances[center] + reduced_costs.min(axis=0) < distances
        )
        distances[shorter] = distances[center] + reduced_costs.min(axis=0)[shorter]
        predecessors[shorter], edge_classes[shorter] = (
            center,
            rows[reduced_costs.argmin(axis=0)][shorter],
        )
        center = int(np.where(unvisited, distances, np.inf).argmin())
    return center, distances, predecessors, edge_classes
