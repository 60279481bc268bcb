"""Assignment of points to a given set of centers.

Small center sets are broadcast to avoid a shuffle. Large ones are partitioned into spatial tiles,
and each point is shuffled only to the tiles that could contain its nearest center.

``centers`` has ``center_id`` and ``features``, plus two optional kinds of keys: ``by`` columns are
join keys that give each group of points its own centers, while ``per`` columns exist only on the
centers and identify alternative layouts, each of which is applied to every point.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcover.functions.matrices import (
    as_matrix,
    iter_row_chunks,
    pairwise_distances,
    top_k_indices,
    find_nearest_centers,
)
from basketcover.limits import TASK_ROWS
from basketcover.operators.batches import (
    Columns,
    PartialAggregation,
    cogroup_slices,
    to_column_dict,
    column_ddl,
    map_batches_with_side_input,
    map_batches_with_broadcast,
    split_groups,
)
from basketcover.operators.skew import GroupSlicer, collect_if_small
from basketcover.operators.spatial.locations import distinct_locations
from basketcover.operators.spatial.tiling import Tiling
from basketcover.runtime import materialize, union_all


def assign_nearest_center(
    points: DataFrame,
    centers: DataFrame,
    by: Sequence[str] = (),
    per: Sequence[str] = (),
    keep: Sequence[str] = (),
    second: bool = False,
    tolerance: float = 0.0,
    farthest: int | None = None,
) -> DataFrame:
    """Assign each point to its nearest center, breaking ties by lowest ``center_id``.

    Returns the key columns, ``point_id``, the ``keep`` columns, ``center_id`` and ``distance``.
    ``second`` adds ``second_distance``, which is infinite if there is no other center. Set
    ``farthest`` to k when only the k largest distances are needed, so batches may prune the rest.
    """

    def assign_batch(
        batch: pa.Table, group_centers: pa.Table, prune: bool = False
    ) -> Iterator[Columns]:
        batch = batch.sort_by("point_id") if prune else batch
        point_coords = as_matrix(batch["features"])
        for layout in split_groups(group_centers.sort_by("center_id"), per):
            nearest = find_nearest_centers(
                point_coords, as_matrix(layout["features"]), tolerance, second
            )
            matched = layout.select([*per, "center_id"]).take(nearest.center)
            result = pa.table(
                {
                    **to_column_dict(batch),
                    **to_column_dict(matched),
                    **nearest._asdict(),
                }
            )
            yield to_column_dict(
                result.take(top_k_indices(nearest.distance, farthest))
                if prune
                else result
            )

    columns = [
        *column_ddl(points, ["point_id", *keep]),
        *column_ddl(centers, [*per, "center_id"]),
        "distance double",
        *(["second_distance double"] if second else []),
    ]
    projected_points = points.select(
        *dict.fromkeys([*by, "point_id", "features", *keep])
    )
    side_input = centers.select(*by, *per, "center_id", "features")
    step = partial(assign_batch, prune=farthest is not None)
    if (table := collect_if_small(side_input)) is not None:
        return map_batches_with_broadcast(projected_points, table, step, columns, by)
    if not GroupSlicer(side_input, by, TASK_ROWS.of(side_input)).needed:
        return cogroup_slices(projected_points, side_input, step, columns, by)

    # Use internal column names to avoid collisions with the tiling columns.
    keys = [f"_key_{i}" for i in range(len(by) + len(per))]
    queries = projected_points.select(
        *by, "point_id", "features", F.struct("point_id", *keep).alias("kept")
    )
    queries = _replicate_per_layout(queries, side_input, by, per).toDF(
        *keys, "point_id", "features", "kept"
    )
    sites = side_input.toDF(*keys, "point_id", "features")
    dimensions = [
        row[0] for row in sites.select(F.size("features")).distinct().collect()
    ]
    candidates = union_all(
        _find_candidate_sites(queries, sites, dim, keys, second, tolerance)
        for dim in dimensions
    )
    restored_keys = [
        F.col(key).alias(name) for key, name in zip(keys, [*by, *per], strict=True)
    ]
    result_columns = ["center_id", "distance", *(["second_distance"] if second else [])]
    assignments = _best_offers(candidates, keys, tolerance)
    return assignments.select(
        *restored_keys[: len(by)], "kept.*", *restored_keys[len(by) :], *result_columns
    )


def _replicate_per_layout(
    queries: DataFrame, centers: DataFrame, by: Sequence[str], per: Sequence[str]
) -> DataFrame:
    """Replicate each query point per layout in its group, with ``by`` and ``per`` columns first."""
    if not per:
        return queries

    def replicate_batch(batch: pa.Table, layouts: pa.Table) -> Iterator[Columns]:
        for i in range(layouts.num_rows):
            yield {
                **to_column_dict(batch),
                **to_column_dict(layouts.take([i] * batch.num_rows)),
            }

    columns = [
        *column_ddl(centers, per),
        *column_ddl(queries, queries.drop(*by).columns),
    ]
    return map_batches_with_side_input(
        queries, centers.select(*by, *per).distinct(), replicate_batch, columns, by
    )


def _find_candidate_sites(
    queries: DataFrame,
    sites: DataFrame,
    dimension: int,
    keys: Sequence[str],
    second: bool,
    tolerance: float,
) -> DataFrame:
    """Find each query point's nearest site in its own tile and each tile in its search radius."""

    def search_tile(batch: pa.Table, tile: pa.Table) -> Iterator[Columns]:
        tile = tile.sort_by("point_id")
        query_coords = as_matrix(batch["features"])
        site_coords = as_matrix(tile["features"])
        nearest, distance, second_distance = find_nearest_centers(
            query_coords, site_coords, tolerance, second
        )
        has_duplicate = tile["weight"].to_numpy()[nearest] > 1
        second_distance = np.where(has_duplicate, distance, second_distance)
        yield {
            **to_column_dict(batch),
            "center_id": tile["point_id"].take(nearest),
            "distance": distance,
            "second_distance": second_distance,
            "radius": (second_distance if second else distance) + tolerance,
        }

    queries, sites = (
        df.filter(F.size("features") == dimension) for df in (queries, sites)
    )
    tiling = Tiling(distinct_locations(sites, dimension, keys), dimension, keys)
    columns = [
        *column_ddl(queries, ["point_id", "features", "kept"]),
        *column_ddl(sites.withColumnRenamed("point_id", "center_id"), ["center_id"]),
        "distance double, second_distance double, radius double",
    ]

    def search_tiles(tile_queries: DataFrame) -> DataFrame:
        return cogroup_slices(
            tile_queries, tiling.locations, search_tile, columns, tiling.keys
        )

    local_candidates = materialize(search_tiles(tiling.homes(queries)))
    tile_queries = tiling.visits(
        local_candidates.select(*queries.columns, "tile", "radius")
    )
    return local_candidates.union(search_tiles(tile_queries.filter("tile != own_tile")))


def _best_offers(offers: DataFrame, keys: Sequence[str], tolerance: float) -> DataFrame:
    """For each point, select the lowest ``center_id`` within ``tolerance`` of the nearest."""
    point_window = Window.partitionBy(*keys, "point_id")
    is_tied = F.col("distance") <= F.min("distance").over(point_window) + tolerance
    is_selected = F.col("center_id") == F.min(
        F.when(F.col("ties"), F.col("center_id"))
    ).over(point_window)
    second_distance = F.min(F.expr("if(won, second_distance, distance)")).over(
        point_window
    )
    return (
        offers.withColumn("ties", is_tied)
        .withColumn("won", is_selected)
        .withColumn("second_distance", second_distance)
        .filter("won")
    )


def find_centers_within_radius(
    points: DataFrame, centers: DataFrame, radius: float
) -> DataFrame:
    """Return each ``point_id`` with the sorted ``center_ids`` within ``radius`` (inclusive).

    The result is empty if there are no centers.
    """

    def search_batch(batch: pa.Table, group_centers: pa.Table) -> Iterator[Columns]:
        group_centers = group_centers.sort_by("center_id")
        point_coords = as_matrix(batch["features"])
        center_coords = as_matrix(group_centers["features"])
        counts, center_indices = [[0]], []
        for chunk in iter_row_chunks(len(point_coords), len(center_coords)):
            within_radius = (
                pairwise_distances(point_coords[chunk], center_coords) <= radius
            )
            counts.append(within_radius.sum(axis=1))
            center_indices.append(np.flatnonzero(within_radius) % len(center_coords))
        offsets = np.cumsum(np.concatenate(counts), dtype=np.int32)
        ids = group_centers["center_id"].to_numpy()[np.concatenate(center_indices)]
        yield {
            "point_id": batch["point_id"],
            "center_ids": pa.ListArray.from_arrays(offsets, ids),
        }

    def merge(partial_results: DataFrame) -> DataFrame:
        merged_ids = F.sort_array(F.flatten(F.collect_list("center_ids")))
        return partial_results.groupBy("point_id").agg(merged_ids.alias("center_ids"))

    columns = ["point_id bigint", "center_ids array<bigint>"]
    projected_points = points.select("point_id", "features")
    side_input = centers.select("center_id", "features")
    return map_batches_with_side_input(
        projected_points,
        side_input,
        search_batch,
        columns,
        in_parts=PartialAggregation(search_batch, merge),
    )
