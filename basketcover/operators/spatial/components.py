"""Connected components of the graph that links points within a given radius.

Each tile first computes its local components (the ``part`` column). Only edges between components
in different tiles are emitted as rows, which keeps the distributed graph small.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.functions.boxes import iter_candidate_blocks
from basketcover.functions.matrices import as_matrix
from basketcover.operators.batches import (
    Columns,
    cogroup_slices,
    to_column_dict,
    column_ddl,
    map_groups,
)
from basketcover.operators.graph import connected_components, local_connected_components
from basketcover.operators.spatial.balls import location_ball_weights
from basketcover.operators.spatial.locations import distinct_locations, join_to_points
from basketcover.operators.spatial.tiling import Tiling
from basketcover.runtime import materialize


def _find_component_roots(probes: pa.Table, tile: pa.Table) -> np.ndarray:
    """Return the lowest connected row index for each tile row, followed by each probe.

    Within a block, a probe keeps only the edge to its first neighbour, and its other edges are
    reattached to that neighbour.
    """
    radii = probes["radius"].to_numpy()
    edges = [np.zeros((2, 0), np.int64)]
    points = as_matrix(tile["features"])
    probe_points = as_matrix(probes["features"])
    for point_idx, probe_idx, distances in iter_candidate_blocks(
        points, probe_points, radii, skip_enclosed=True
    ):
        if distances is None:
            first_neighbour = np.zeros(len(probe_idx), np.int64)
            edges.append(np.stack([np.full_like(point_idx, point_idx[0]), point_idx]))
        else:
            in_range = distances <= radii[probe_idx, None]
            probe_idx = probe_idx[in_range.any(axis=1)]
            in_range = in_range[in_range.any(axis=1)]
            first_neighbour, (probe_pos, neighbour_pos) = (
                in_range.argmax(axis=1),
                in_range.nonzero(),
            )
            adjacency = np.zeros((len(point_idx), len(point_idx)), bool)
            adjacency[first_neighbour[probe_pos], neighbour_pos] = True
            edges.append(point_idx[np.stack(adjacency.nonzero())])
        edges.append(np.stack([point_idx[first_neighbour], tile.num_rows + probe_idx]))
    return local_connected_components(
        tile.num_rows + probes.num_rows, *np.hstack(edges)
    )


def _label_tile_components(tile: pa.Table) -> Iterator[Columns]:
    tile = tile.sort_by("point_id")
    yield {
        **to_column_dict(tile),
        "part": tile["point_id"].take(
            _find_component_roots(tile, tile)[: tile.num_rows]
        ),
    }


def _find_cross_tile_edges(probes: pa.Table, tile: pa.Table) -> Iterator[Columns]:
    local_labels = np.concatenate([tile["part"].to_numpy(), probes["part"].to_numpy()])
    edges = pa.table(
        {"a": local_labels, "b": local_labels[_find_component_roots(probes, tile)]}
    )
    yield to_column_dict(edges.group_by(["a", "b"], use_threads=False).aggregate([]))


def label_components(points: DataFrame, radius: float, dimension: int) -> DataFrame:
    """Label each point with its component's lowest id and size, linking points within ``radius``."""
    require_at_least(0, radius=radius)
    tiling = Tiling(distinct_locations(points, dimension), dimension)
    return join_to_points(
        _label_locations(tiling, radius), points, tiling.locations, dimension
    )


def label_dense_spots(
    points: DataFrame, radius: float, min_weight: int, dimension: int
) -> DataFrame:
    """Label the components of core points, which have at least ``min_weight`` within ``radius``.

    This stops sparse chains of noise points from merging clusters (DBSCAN*; Campello et al. 2013).
    """
    require_at_least(0, radius=radius)
    tiling = Tiling(distinct_locations(points, dimension), dimension)
    ball_weights = location_ball_weights(tiling, F.lit(float(radius)))
    core_tiling = Tiling(
        ball_weights.filter(F.col("ball_weight") >= min_weight), dimension
    )
    return join_to_points(
        _label_locations(core_tiling, radius), points, tiling.locations, dimension
    )


def _label_locations(tiling: Tiling, radius: float) -> DataFrame:
    probes = tiling.locations.withColumn("radius", F.lit(float(radius)))
    schema = [
        *column_ddl(probes, ["point_id", "features", "weight", "radius"]),
        "part bigint",
    ]
    local_labels = materialize(
        map_groups(probes, _label_tile_components, schema, tiling.keys)
    )

    visits = tiling.visits(local_labels, stop_at_enclosed=True)
    cross_tile_visits = visits.filter("enclosed_id IS NULL AND tile != own_tile")
    edges = cogroup_slices(
        cross_tile_visits,
        local_labels,
        _find_cross_tile_edges,
        ["a bigint", "b bigint"],
        tiling.keys,
    )
    # An enclosed tile is also enclosed by its own members, so they all link to its lowest point id.
    enclosed_edges = visits.filter(F.isnotnull("enclosed_id")).select(
        "part", "enclosed_id"
    )
    global_labels = connected_components(edges.drop("tile").union(enclosed_edges)).toDF(
        "part", "component"
    )

    local_components = materialize(
        local_labels.groupBy("part")
        .agg(F.sum("weight").alias("size"))
        .join(global_labels, "part", "left")
        .withColumn("component", F.coalesce("component", "part"))
    )
    component_stats = local_components.groupBy("component").agg(
        F.min("part").alias("component_id"), F.sum("size").alias("component_size")
    )
    labels = local_labels.join(
        local_components.join(component_stats, "component"), "part"
    )
    return labels.select("features", "component_id", "component_size")
