"""Epsilon-nets: centers that are more than a radius apart and cover every point within it."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_positive
from basketcover.functions.boxes import iter_candidate_blocks
from basketcover.functions.matrices import as_matrix
from basketcover.functions.vectors import snap_to_grid
from basketcover.operators.batches import (
    Columns,
    cogroup_slices,
    to_column_dict,
    column_ddl,
    map_groups,
)
from basketcover.operators.spatial.locations import distinct_locations, join_to_points
from basketcover.operators.spatial.tiling import Tiling
from basketcover.runtime import materialize, union_all


def cover_with_net(points: DataFrame, radius: float, dimension: int) -> DataFrame:
    """Return the ``center_point_id`` that covers each point and the ``distance`` to that center.

    Each iteration selects centers in all tiles in parallel and removes the locations they cover.
    The rest are outside the radius of every existing center, so the next iteration can process
    them independently.
    """
    require_positive(radius=radius)
    initial_columns = {"tile": F.expr("0L"), "radius": F.lit(float(radius))}
    locations = materialize(
        distinct_locations(points, dimension).withColumns(initial_columns)
    )
    remaining = locations
    n_remaining = locations.count()
    covered = []
    while n_remaining or not covered:
        tiling = Tiling(_downsample_by_grid(remaining, radius, dimension), dimension)
        assignments = materialize(
            remaining.join(
                _propose_center_assignments(remaining, tiling), "point_id", "left"
            )
        )
        covered.append(
            assignments.filter(F.isnotnull("offer")).select("features", "offer.*")
        )
        remaining = assignments.filter(F.isnull("offer")).drop("offer")
        n_remaining = remaining.count()
    return join_to_points(union_all(covered), points, locations, dimension).select(
        "point_id", "center_point_id", "distance"
    )


def _downsample_by_grid(
    locations: DataFrame, radius: float, dimension: int
) -> DataFrame:
    """Keep one candidate per small grid cell, so tiles stay wide regardless of point density."""
    cell = snap_to_grid("features", radius / 4, dimension).alias("cell")
    min_ids = locations.groupBy(cell).agg(F.min("point_id").alias("point_id"))
    return locations.join(min_ids, "point_id", "left_semi")


def _propose_center_assignments(locations: DataFrame, tiling: Tiling) -> DataFrame:
    """Select centers from the tiled candidates and match locations to a center within their radius.

    At a tile boundary, only the tile with the lower hash selects centers, so they never conflict.
    """
    conflicts = tiling.visits(tiling.locations).filter(
        "xxhash64(tile) < xxhash64(own_tile)"
    )
    eligible = tiling.locations.join(
        conflicts.select("point_id"), "point_id", "left_anti"
    )
    centers = map_groups(
        eligible,
        _select_separated_centers,
        column_ddl(eligible, ["point_id", "features"]),
        tiling.keys,
    )
    schema = ["point_id bigint", "distance double", "center_point_id bigint"]
    matches = cogroup_slices(
        tiling.visits(locations), centers, _match_probes_to_centers, schema, tiling.keys
    )
    return matches.groupBy("point_id").agg(
        F.expr("min(struct(distance, center_point_id)) AS offer")
    )


def _select_separated_centers(tile: pa.Table) -> Iterator[Columns]:
    tile = tile.sort_by("point_id")
    points = as_matrix(tile["features"])
    radii = tile["radius"].to_numpy()
    is_uncovered = np.ones(tile.num_rows, bool)
    center_idx = []
    for point_idx, probe_idx, distances in iter_candidate_blocks(points, points, radii):
        for pos, row in enumerate(point_idx):
            if is_uncovered[row]:
                center_idx.append(row)
                is_uncovered[probe_idx[distances[:, pos] <= radii[row]]] = False
    yield to_column_dict(tile.take(center_idx))


def _match_probes_to_centers(probes: pa.Table, centers: pa.Table) -> Iterator[Columns]:
    centers = centers.sort_by("point_id")
    radii = probes["radius"].to_numpy()
    nearest_distances = np.full(probes.num_rows, np.inf)
    nearest_idx = np.zeros(probes.num_rows, np.int64)
    center_points = as_matrix(centers["features"])
    probe_points = as_matrix(probes["features"])
    for center_idx, probe_idx, distances in iter_candidate_blocks(
        center_points, probe_points, radii
    ):
        has_nearer = distances.min(axis=1) < nearest_distances[probe_idx]
        nearest_distances[probe_idx[has_nearer]] = distances[has_nearer].min(axis=1)
        nearest_idx[probe_idx[has_nearer]] = center_idx[
            distances[has_nearer].argmin(axis=1)
        ]
    is_covered = nearest_distances <= radii
    yield {
        "point_id": probes["point_id"].filter(is_covered),
        "distance": nearest_distances[is_covered],
        "center_point_id": centers["point_id"].take(nearest_idx[is_covered]),
    }
