"""Spatial partitioning into compact, size-bounded tiles, and routing of radius queries to them.

A fixed grid produces skewed partitions in dense regions. Instead, any tile above the row limit is
split at the medians of a sample, which keeps tiles balanced regardless of dimension or density.
The sample only determines the split boundaries; all locations are kept.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import InvalidArgumentError
from basketcover.functions.boxes import (
    max_distance_to_box,
    build_balanced_cells,
    min_distance_to_box,
)
from basketcover.functions.matrices import as_list_array, as_matrix, row_norms, take
from basketcover.functions.vectors import all_axes_match, map_axes
from basketcover.limits import TASK_ROWS
from basketcover.operators.batches import (
    Columns,
    to_column_dict,
    column_ddl,
    map_batches_with_side_input,
    map_groups,
)
from basketcover.operators.skew import as_lookup, group_sizes
from basketcover.runtime import materialize, union_all

# Maximum number of children per split. Child ids are tile * FAN_OUT + child.
FAN_OUT = 64

# Target child size as a fraction of the row limit, leaving headroom for sampling error.
TILE_FILL_FACTOR = 0.6
SAMPLE_PER_CHILD = 256

WORKING_COLUMNS = frozenset({"tile", "own_tile", "parent", "radius", "size"})


class Tiling:
    """Distinct ``locations`` partitioned by a ``tile`` column; ``keys`` identify group and tile."""

    def __init__(self, locations: DataFrame, dimension: int, by: Sequence[str] = ()):
        if conflicting_keys := WORKING_COLUMNS.intersection(by):
            raise InvalidArgumentError(
                f"rename the group keys {sorted(conflicting_keys)}; tiles use them"
            )
        self.dimension = dimension
        self.by = list(by)
        self.keys = [*by, "tile"]
        self._limit = TASK_ROWS.of(locations)
        self._levels: list[DataFrame] = []
        self.locations = materialize(locations.withColumn("tile", F.expr("0L")))
        oversized_tiles = self._crowded(group_sizes(self.locations, self.keys))
        while oversized_tiles is not None:
            self.locations = materialize(self._refine(oversized_tiles))
            self._levels.append(materialize(self._describe()))
            oversized_tiles = self._crowded(self._levels[-1])

    @property
    def is_cut(self) -> bool:
        """Whether any group has more than one tile."""
        return bool(self._levels)

    def homes(self, probes: DataFrame) -> DataFrame:
        """Assign each probe of a tiled group a nearby ``tile`` to start its search from."""
        assigned = probes.withColumn("tile", F.expr("0L"))
        output_ddl = column_ddl(assigned, assigned.drop(*self.by).columns)
        for tiles in self._levels:
            parent_probes = assigned.withColumnRenamed("tile", "parent")
            assigned = map_batches_with_side_input(
                parent_probes,
                tiles,
                _assign_to_nearest_child,
                output_ddl,
                [*self.by, "parent"],
            )
            assigned = materialize(assigned.drop("parent"))
        return assigned

    def visits(self, probes: DataFrame, stop_at_enclosed: bool = False) -> DataFrame:
        """Replicate each probe to every tile within its ``radius``.

        The input ``tile`` column (0 for a probe that is not one of the locations) becomes
        ``own_tile``. With ``stop_at_enclosed``, traversal stops early at a tile of any level that
        lies inside the query ball and is no wider than its radius. Only those rows have a non-null
        ``enclosed_weight`` and ``enclosed_id``: the tile's total weight and minimum point id.
        """
        null_columns = {
            name: F.lit(None).cast("bigint")
            for name in ("enclosed_weight", "enclosed_id")
        }
        root_tile = F.expr(f"tile div {FAN_OUT ** len(self._levels)}")
        frontier = probes.withColumns(
            {**null_columns, "own_tile": F.col("tile"), "tile": root_tile}
        )
        output_ddl = column_ddl(frontier, frontier.drop(*self.by).columns)
        route_batch = partial(_route_to_overlapping_children, stop_at_enclosed)
        enclosed_dfs = []
        for tiles in self._levels:
            parent_probes = frontier.withColumnRenamed("tile", "parent")
            routed = map_batches_with_side_input(
                parent_probes, tiles, route_batch, output_ddl, [*self.by, "parent"]
            )
            routed = materialize(routed.drop("parent"))
            enclosed_dfs.append(routed.filter(F.isnotnull("enclosed_id")))
            frontier = routed.filter(F.isnull("enclosed_id"))
        return union_all([frontier, *enclosed_dfs]) if stop_at_enclosed else frontier

    def _crowded(self, tiles: DataFrame) -> DataFrame | None:
        return as_lookup(
            tiles.filter(F.col("size") > self._limit).select(*self.keys, "size")
        )

    def _describe(self) -> DataFrame:
        return self.locations.groupBy(*self.keys).agg(
            F.expr(f"tile div {FAN_OUT} AS parent"),
            F.count("*").alias("size"),
            F.sum("weight").alias("weight"),
            F.min("point_id").alias("point_id"),
            map_axes("min(features[{axis}])", self.dimension).alias("lower"),
            map_axes("max(features[{axis}])", self.dimension).alias("upper"),
        )

    def _refine(self, oversized_tiles: DataFrame) -> DataFrame:
        """Reassign every location to a child tile; tiles within the limit get a single child."""
        per_child = min(SAMPLE_PER_CHILD, math.ceil(TILE_FILL_FACTOR * self._limit))
        target_rows = F.greatest(
            F.lit(TILE_FILL_FACTOR * self._limit), F.col("size") / FAN_OUT
        )
        sample = (
            self.locations.join(oversized_tiles, self.keys)
            .filter(
                F.pmod(F.xxhash64("point_id", "size"), F.ceil(target_rows)) < per_child
            )
            .select(*self.keys, "features")
        )
        output_ddl = ["child int", "lower array<double>", "upper array<double>"]
        cells = as_lookup(
            map_groups(sample, partial(_split_tile, per_child), output_ddl, self.keys)
        )
        bounds_predicate = (
            "features[{axis}] > lower[{axis}] AND features[{axis}] <= upper[{axis}]"
        )
        return (
            self.locations.join(cells, self.keys, "left")
            .filter(
                F.isnull("child") | all_axes_match(bounds_predicate, self.dimension)
            )
            .withColumn("tile", F.expr(f"tile * {FAN_OUT} + zeroifnull(child)"))
            .select(*self.locations.columns)
        )


def _split_tile(per_child: int, sample: pa.Table) -> Iterator[Columns]:
    lower, upper = build_balanced_cells(
        as_matrix(sample["features"]), per_child, FAN_OUT
    )
    yield {
        "child": range(len(lower)),
        "lower": as_list_array(lower),
        "upper": as_list_array(upper),
    }


def _assign_to_nearest_child(probes: pa.Table, children: pa.Table) -> Iterator[Columns]:
    """Assign each probe to the child tile with the nearest bounding box."""
    coords = as_matrix(probes["features"])
    children = children.sort_by("tile")
    boxes = zip(as_matrix(children["lower"]), as_matrix(children["upper"]), strict=True)
    nearest_indices = np.argmin(
        [min_distance_to_box(coords, *box) for box in boxes], axis=0
    )
    yield {**to_column_dict(probes), "tile": children["tile"].take(nearest_indices)}


def _route_to_overlapping_children(
    stop_at_enclosed: bool, probes: pa.Table, children: pa.Table
) -> Iterator[Columns]:
    """Replicate each probe to the child tiles whose bounding boxes intersect its query ball."""
    coords = as_matrix(probes["features"])
    radii = probes["radius"].to_numpy()
    lowers = as_matrix(children["lower"])
    uppers = as_matrix(children["upper"])
    matches, min_radii = [], []
    for lower, upper, diagonal in zip(
        lowers, uppers, row_norms(uppers - lowers), strict=True
    ):
        matches.append(
            np.flatnonzero(min_distance_to_box(coords, lower, upper) <= radii)
        )
        min_radii.append(
            np.maximum(
                max_distance_to_box(take(coords, matches[-1]), lower, upper), diagonal
            )
        )
    probe_indices = np.concatenate(matches)
    tiles = children.select(["tile", "weight", "point_id"])
    tiles = tiles.take(np.repeat(np.arange(len(matches)), list(map(len, matches))))
    should_descend = ~(
        stop_at_enclosed & (np.concatenate(min_radii) <= radii[probe_indices])
    )
    yield {
        **to_column_dict(probes.take(probe_indices)),
        "tile": tiles["tile"],
        "enclosed_weight": pa.array(tiles["weight"].to_numpy(), mask=should_descend),
        "enclosed_id": pa.array(tiles["point_id"].to_numpy(), mask=should_descend),
    }
