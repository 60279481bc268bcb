"""Nearest neighbours within one point set.

Each location searches its own tile first. The resulting distance bounds the search radius, so
other tiles, however distant, are searched only if they could contain a nearer neighbour.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.functions.boxes import iter_candidate_blocks
from basketcover.functions.matrices import as_list_array, as_matrix
from basketcover.operators.batches import (
    Columns,
    cogroup_slices,
    to_column_dict,
    column_ddl,
    map_groups,
)
from basketcover.operators.ranking import top_rows
from basketcover.operators.skew import broadcast_if_small
from basketcover.operators.spatial.locations import distinct_locations, join_to_points
from basketcover.operators.spatial.tiling import Tiling
from basketcover.runtime import materialize

NEIGHBOUR_COLUMNS = [
    "distances array<double>",
    "ids array<bigint>",
    "weights array<bigint>",
]


def _find_nearest_in_tile(
    probes: pa.Table, tile: pa.Table, radii: np.ndarray, count: int, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distances and row indices of each probe's nearest neighbours.

    The probe itself is excluded. Missing neighbours have a NaN distance.
    """
    nearest_distances = np.full((probes.num_rows, count), np.nan)
    nearest_idx = np.zeros(nearest_distances.shape, np.int64)
    probe_ids = probes["point_id"].to_numpy()
    tile_point_ids = tile["point_id"].to_numpy()
    points = as_matrix(tile["features"])
    probe_points = as_matrix(probes["features"])
    for point_idx, probe_idx, distances in iter_candidate_blocks(
        points, probe_points, radii
    ):
        distances[probe_ids[probe_idx, None] == tile_point_ids[point_idx]] = np.nan
        has_nearer = ~(
            np.fmin.reduce(distances, axis=1) >= nearest_distances[probe_idx, -1]
        )
        probe_idx = probe_idx[has_nearer]
        distances = distances[has_nearer]
        candidate_distances = np.hstack([nearest_distances[probe_idx], distances])
        candidate_idx = np.hstack(
            [nearest_idx[probe_idx], np.broadcast_to(point_idx, distances.shape)]
        )
        order = np.argpartition(candidate_distances, range(count), axis=1)[:, :count]
        nearest_distances[probe_idx] = np.take_along_axis(
            candidate_distances, order, axis=1
        )
        nearest_idx[probe_idx] = np.take_along_axis(candidate_idx, order, axis=1)
        radii[probe_idx] = np.fmin(
            radii[probe_idx], nearest_distances[probe_idx, -1] / slack
        )
    return nearest_distances, nearest_idx


def _search_tile(
    count: int, slack: float, probes: pa.Table, tile: pa.Table
) -> Iterator[Columns]:
    distances, nearest_idx = _find_nearest_in_tile(
        probes, tile, probes["radius"].to_numpy().copy(), count, slack
    )
    yield {
        **to_column_dict(probes),
        "radius": np.fmin(distances[:, -1] / slack, np.inf),
        "distances": as_list_array(distances),
        "ids": as_list_array(tile["point_id"].to_numpy()[nearest_idx]),
        "weights": as_list_array(tile["weight"].to_numpy()[nearest_idx]),
    }


def _search_own_tile(count: int, slack: float, tile: pa.Table) -> Iterator[Columns]:
    """Find each location's nearest neighbours within its own tile.

    A first pass with radius 0 scans only the location's own block to bound the search radius.
    """
    own_block_distances, _ = _find_nearest_in_tile(
        tile, tile, np.zeros(tile.num_rows), count, slack
    )
    radii = np.fmin(own_block_distances[:, -1] / slack, np.inf)
    return _search_tile(
        count, slack, tile.append_column("radius", pa.array(radii)), tile
    )


def nearest_locations(tiling: Tiling, count: int, slack: float = 1.0) -> DataFrame:
    """Return each location's ``count`` nearest other locations, one row per neighbour.

    Adds ``neighbor_id``, ``neighbor_weight``, ``distance`` and ``rank``. Each distance is at most
    ``slack`` times the true one, so the default is exact.
    """
    location_columns = [
        name for name in tiling.locations.columns if name not in tiling.keys
    ]
    schema = [
        *column_ddl(tiling.locations, location_columns),
        "radius double",
        *NEIGHBOUR_COLUMNS,
    ]
    candidates = map_groups(
        tiling.locations, partial(_search_own_tile, count, slack), schema, tiling.keys
    )
    if tiling.is_cut:
        candidates = materialize(candidates)
        visits = tiling.visits(
            candidates.select(*tiling.keys, *location_columns, "radius")
        ).filter("tile != own_tile")
        search_fn = partial(_search_tile, count, slack)
        candidates = candidates.union(
            cogroup_slices(visits, tiling.locations, search_fn, schema, tiling.keys)
        )
    neighbours = candidates.selectExpr(
        *tiling.by,
        *location_columns,
        "inline(arrays_zip(distances, ids, weights)) AS (distance, neighbor_id, neighbor_weight)",
    ).filter("NOT isnan(distance)")
    return top_rows(
        neighbours, ["distance", "neighbor_id"], count, [*tiling.by, "point_id"]
    )


def near_neighbours(points: DataFrame, dimension: int, slack: float = 1.0) -> DataFrame:
    """Return a neighbour for each point, at most ``slack`` times as far as its nearest one."""
    require_at_least(1, slack=slack)
    max_id = F.max("point_id").alias("last_id")
    tiling = Tiling(distinct_locations(points, dimension, extra=[max_id]), dimension)
    duplicate_matches = tiling.locations.filter("point_id < last_id").selectExpr(
        "features", "point_id AS first_id", "last_id AS other_id", "0D AS distance"
    )
    singleton_matches = nearest_locations(tiling, 1, slack).filter("point_id = last_id")
    matches = duplicate_matches.union(
        singleton_matches.select("features", "point_id", "neighbor_id", "distance")
    )
    return join_to_points(matches, points, tiling.locations, dimension).selectExpr(
        "point_id",
        "IF(point_id = first_id, other_id, first_id) AS neighbor_id",
        "distance",
    )


def most_isolated(points: DataFrame, dimension: int, nth: int, count: int) -> DataFrame:
    """Return the top ``count`` points by ``isolation``, their ``nth`` nearest neighbour distance."""
    require_at_least(1, nth=nth, count=count)
    points = points.select("point_id", "features")
    tiling = Tiling(distinct_locations(points, dimension), dimension)
    cumulative_weight = F.sum("neighbor_weight").over(
        Window.partitionBy("point_id").orderBy("rank")
    )
    sparse_locations = (
        nearest_locations(tiling, nth)
        .withColumn("others", F.col("weight") - 1 + cumulative_weight)
        .filter(f"others >= {nth} AND others - neighbor_weight < {nth}")
        .selectExpr("point_id", "features", "distance AS isolation")
    )
    dense_locations = tiling.locations.filter(F.col("weight") > nth).selectExpr(
        "point_id", "features", "0D"
    )
    # A location sorts the same as its lowest-id point, so the top locations contain the top points.
    order = [F.desc("isolation"), "point_id"]
    top_locations = materialize(
        sparse_locations.union(dense_locations)
        .orderBy(*order)
        .limit(count)
        .drop("point_id")
    )
    candidates = points.join(broadcast_if_small(top_locations), "features").select(
        "point_id", "isolation"
    )
    return candidates.orderBy(*order).limit(count)
