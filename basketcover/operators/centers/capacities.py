"""Capacity-constrained assignment of points to centers, with a bound on the added distance.

Points are aggregated into classes, and the small transportation problem between classes and centers
is solved exactly. Its dual prices give a lower bound on the cost of the optimal point assignment.
While the optimality gap is too large, each class is split by its points' lowest-cost center at
those prices (aggregate and iterative disaggregate; Park and Klabjan 2016). The classes depend on
the geometry of the centers, not on the number of points.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import InvalidArgumentError, require_at_least, require_positive
from basketcover.functions.matrices import as_list_array, as_matrix, pairwise_distances
from basketcover.functions.transport import solve_min_cost_flow
from basketcover.functions.vectors import distance, map_axes
from basketcover.operators.batches import (
    Columns,
    to_column_dict,
    column_ddl,
    map_batches,
    map_groups,
)
from basketcover.operators.ranking import number_rows
from basketcover.operators.skew import join_lookup
from basketcover.runtime import materialize, create_local_df

ASSIGNMENT_SCHEMA = (
    "point_id bigint, center_id bigint, distance double, nearest_distance double"
)
SITES_SCHEMA = "site int, center_id bigint, at array<double>"
QUOTAS_SCHEMA = "class bigint, site int, start bigint, end bigint, is_split boolean, prices array<double>"

# The transportation problem has one column per center.
MAX_CENTERS = 1_000

# Replaces distances whose square overflows, so that their differences are not NaN.
MAX_DISTANCE = 1e155


def assign_within_capacity(
    points: DataFrame, centers: DataFrame, headroom: float, excess: float
) -> DataFrame:
    """Return each point's assigned ``center_id``, ``distance`` to it and ``nearest_distance``.

    Each center's capacity is ``headroom`` times the mean number of points per center, rounded up.
    The added distance is at most ``1 + excess`` times the optimum. Points at the same location may
    be assigned to different centers.
    """
    require_at_least(1, headroom=headroom)
    require_positive(excess=excess)
    sites = centers.select("center_id", "features").limit(MAX_CENTERS + 1).toArrow()
    sites = sites.sort_by("center_id")
    if sites.num_rows > MAX_CENTERS:
        raise InvalidArgumentError(f"there must be at most {MAX_CENTERS} centers")
    if not sites.num_rows or not (n_points := points.count()):
        return create_local_df(points.sparkSession, [], ASSIGNMENT_SCHEMA)
    capacity = math.ceil(headroom * n_points / sites.num_rows)
    center_coords = as_matrix(sites["features"])
    site_rows = zip(range(sites.num_rows), *sites.to_pydict().values(), strict=True)
    site_lookup = create_local_df(points.sparkSession, site_rows, SITES_SCHEMA)

    price_history = [np.zeros(sites.num_rows)]
    classes = _aggregate_classes(points, center_coords, price_history)
    while True:
        quotas = materialize(
            map_groups(classes, partial(_plan_quotas, capacity), [QUOTAS_SCHEMA])
        )
        with_sites = _assign_by_quota(
            _assign_classes(points, center_coords, price_history), quotas.drop("prices")
        )
        with_distances = with_sites.join(F.broadcast(site_lookup), "site").withColumn(
            "distance", distance("features", "at", center_coords.shape[1])
        )
        assigned = materialize(with_distances.drop("site", "at", "features", "class"))
        extra_distance_expr = (
            f"least(distance, {MAX_DISTANCE}) - least(nearest_distance, {MAX_DISTANCE})"
        )
        added_distance = assigned.selectExpr(f"sum({extra_distance_expr})").first()[0]

        price_history = [*price_history, np.array(quotas.first().prices)]
        n_before = classes.count()
        classes = _aggregate_classes(points, center_coords, price_history)
        n_after, total_min_cost = classes.agg(F.count("*"), F.sum("cheapest")).first()
        lower_bound = total_min_cost - capacity * price_history[-1].sum()
        # If no class splits, each is assigned to its points' lowest-cost centers, which is optimal.
        if n_after == n_before or added_distance <= (1 + excess) * lower_bound:
            return assigned.select(
                "point_id", "center_id", "distance", "nearest_distance"
            )


def _compute_extra_distances(
    batch: pa.Table, center_coords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest-center distance and the extra distance to every center."""
    distances = pairwise_distances(as_matrix(batch["features"]), center_coords)
    nearest = distances.min(axis=1)
    return (
        nearest,
        distances.clip(max=MAX_DISTANCE) - nearest.clip(max=MAX_DISTANCE)[:, None],
    )


def _compute_class_ids(
    extra_distances: np.ndarray, price_history: list[np.ndarray]
) -> np.ndarray:
    """Hash each point's lowest-cost center under every price vector into a class ID."""
    class_ids = np.zeros(len(extra_distances), np.uint64)
    for prices in price_history:
        best_sites = (extra_distances + prices).argmin(axis=1).astype(np.uint64)
        class_ids = class_ids * np.uint64(0x9E3779B97F4A7C15) + best_sites
    return class_ids.view(np.int64)


def _assign_classes(
    points: DataFrame, center_coords: np.ndarray, price_history: list[np.ndarray]
) -> DataFrame:
    def classify_batch(batch: pa.Table) -> Iterator[Columns]:
        nearest, extra_distances = _compute_extra_distances(batch, center_coords)
        class_ids = _compute_class_ids(extra_distances, price_history)
        yield {**to_column_dict(batch), "class": class_ids, "nearest_distance": nearest}

    points = points.select("point_id", "features")
    columns = [
        *column_ddl(points, points.columns),
        "class bigint",
        "nearest_distance double",
    ]
    return materialize(map_batches(points, classify_batch, columns))


def _aggregate_classes(
    points: DataFrame, center_coords: np.ndarray, price_history: list[np.ndarray]
) -> DataFrame:
    """Sum point counts, extra distances and minimum costs at the latest prices by class."""

    def aggregate_batch(batch: pa.Table) -> Iterator[Columns]:
        _, extra_distances = _compute_extra_distances(batch, center_coords)
        class_ids, class_indices = np.unique(
            _compute_class_ids(extra_distances, price_history), return_inverse=True
        )
        yield {
            "class": class_ids,
            "weight": np.bincount(class_indices),
            "detours": as_list_array(
                np.column_stack(
                    [np.bincount(class_indices, col) for col in extra_distances.T]
                )
            ),
            "cheapest": np.bincount(
                class_indices, (extra_distances + price_history[-1]).min(axis=1)
            ),
        }

    columns = ["class bigint, weight bigint, detours array<double>, cheapest double"]
    return materialize(
        map_batches(points.select("features"), aggregate_batch, columns)
        .groupBy("class")
        .agg(
            F.sum("weight").alias("weight"),
            map_axes("sum(detours[{axis}])", len(center_coords)).alias("detours"),
            F.sum("cheapest").alias("cheapest"),
        )
    )


def _plan_quotas(capacity: int, classes: pa.Table) -> Iterator[Columns]:
    """Yield the row range ``[start, end)`` of each class that is allocated to each center."""
    classes = classes.sort_by("class")
    weights = classes["weight"].to_numpy()
    mean_extra_distances = as_matrix(classes["detours"]) / weights[:, None]
    flows, prices = solve_min_cost_flow(mean_extra_distances, weights, capacity)
    rows, sites = np.nonzero(flows)
    ends = flows.cumsum(axis=1)[rows, sites]
    yield {
        "class": classes["class"].take(rows),
        "site": sites,
        "start": ends - flows[rows, sites],
        "end": ends,
        "is_split": flows[rows, sites] < weights[rows],
        "prices": [prices] * len(rows),
    }


def _assign_by_quota(classified: DataFrame, quotas: DataFrame) -> DataFrame:
    """Assign each point a ``site``. Only points in the few split classes need row numbers."""
    split_quotas = quotas.filter("is_split")
    columns = [*classified.columns, "site"]
    split_points = join_lookup(classified, split_quotas, ["class"], "left_semi")
    numbered_points = number_rows(split_points, ["point_id"], "place", ["class"])
    split_assignments = join_lookup(numbered_points, split_quotas, ["class"]).filter(
        "place >= start AND place < end"
    )
    unsplit_assignments = join_lookup(
        classified, quotas.filter("NOT is_split"), ["class"]
    )
    return unsplit_assignments.select(columns).union(split_assignments.select(columns))
