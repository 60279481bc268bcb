"""Sum the weight within a radius of each point without materializing point pairs."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least, require_positive
from basketcover.functions.boxes import sum_weights_within_radius
from basketcover.functions.matrices import as_matrix
from basketcover.functions.vectors import snap_to_grid
from basketcover.operators.batches import (
    Columns,
    cogroup_slices,
    to_column_dict,
    column_ddl,
    map_batches_with_broadcast,
)
from basketcover.operators.skew import collect_if_small
from basketcover.operators.spatial.blocks import MEMBER_COLUMNS, explode_members, unpack
from basketcover.operators.spatial.locations import distinct_locations, join_to_points
from basketcover.operators.spatial.tiling import Tiling

LOCATION = ["point_id", "features", "weight"]


def _sum_weights_in_tile(probes: pa.Table, tile: pa.Table) -> Iterator[Columns]:
    radii = probes["radius"].to_numpy()
    weights = tile["weight"].to_numpy()
    points = as_matrix(tile["features"])
    probe_points = as_matrix(probes["features"])
    yield {
        **to_column_dict(probes),
        "found": sum_weights_within_radius(points, weights, probe_points, radii),
    }


def _weigh_blocks(blocks: pa.Table, probes: pa.Table) -> Iterator[Columns]:
    for probe_weights in _sum_weights_in_tile(probes, unpack(blocks)):
        yield to_column_dict(pa.table(probe_weights).filter(probe_weights["found"] > 0))


def _probe_tile_weights(
    tiling: Tiling, probes: DataFrame, probe_columns: Sequence[str]
) -> DataFrame:
    """Return ``probe_columns`` and the weight ``found`` in each tile within a probe's radius.

    A tile fully inside the ball contributes its total weight, so only boundary tiles are scanned.
    """
    output_columns = [*tiling.by, *probe_columns]
    visits = tiling.visits(probes, stop_at_enclosed=True)
    shuffle_columns = dict.fromkeys([*output_columns, "features", "tile", "radius"])
    boundary_weights = cogroup_slices(
        visits.filter(F.isnull("enclosed_id")).select(*shuffle_columns),
        tiling.locations.filter("weight > 0").select(
            *tiling.keys, "features", "weight"
        ),
        _sum_weights_in_tile,
        [*column_ddl(visits, probe_columns), "found bigint"],
        tiling.keys,
    )
    enclosed_weights = visits.filter("enclosed_weight >= 0").selectExpr(
        *output_columns, "enclosed_weight AS found"
    )
    return boundary_weights.drop("tile").unionByName(enclosed_weights)


def location_ball_weights(tiling: Tiling, radius: Column) -> DataFrame:
    """Return each location with ``ball_weight``, its group's weight within ``radius`` inclusive."""
    tile_weights = _probe_tile_weights(
        tiling, tiling.locations.withColumn("radius", radius), LOCATION
    )
    return tile_weights.groupBy(*tiling.by, *LOCATION).agg(
        F.sum("found").alias("ball_weight")
    )


class BlockWeights:
    """Sums the weight in materialized ``blocks`` within a radius of arbitrary query points.

    Small query sets are broadcast to the blocks; large ones are shuffled to tiles.
    """

    def __init__(self, blocks: DataFrame, dimension: int, by: Sequence[str] = ()):
        self._blocks = blocks.filter("array_max(weights) > 0").select(
            *by, *MEMBER_COLUMNS
        )
        self._dimension, self._by = dimension, list(by)

    def around(
        self, query_points: DataFrame, radii: Mapping[str, Column], keep: Sequence[str]
    ) -> DataFrame:
        """Return ``point_id``, the ``keep`` columns and one weight column per named radius.

        Query points whose weights are all 0 are omitted.
        """
        keys = [*self._by, "point_id", *keep]
        probe_columns = ["point_id", *keep, "_ball"]
        exploded_radii = F.posexplode(F.array(*radii.values())).alias("_ball", "radius")
        probes = query_points.select(
            *dict.fromkeys([*keys, "features"]), exploded_radii
        )
        if (probe_table := collect_if_small(probes)) is not None:
            schema = [*column_ddl(probes, probe_columns), "found bigint"]
            partial_weights = map_batches_with_broadcast(
                self._blocks, probe_table, _weigh_blocks, schema, self._by
            )
        else:
            partial_weights = _probe_tile_weights(
                self._tiling, probes.withColumn("tile", F.expr("0L")), probe_columns
            )
        sums = [
            F.expr(f"sum(IF(_ball = {i}, found, 0)) AS {name}")
            for i, name in enumerate(radii)
        ]
        return partial_weights.filter("found > 0").groupBy(*keys).agg(*sums)

    @cached_property
    def _tiling(self) -> Tiling:
        locations = explode_members(self._blocks, self._dimension, self._by).filter(
            "weight > 0"
        )
        return Tiling(locations, self._dimension, self._by)


def compute_ball_weights(points: DataFrame, radius: float, dimension: int) -> DataFrame:
    """Return each ``point_id`` with ``ball_weight``, the weight within ``radius`` including its own."""
    require_at_least(0, radius=radius)
    tiling = Tiling(distinct_locations(points, dimension), dimension)
    weights = location_ball_weights(tiling, F.lit(float(radius))).select(
        "features", "ball_weight"
    )
    return join_to_points(weights, points, tiling.locations, dimension)


def estimate_ball_weights(
    points: DataFrame, radius: float, slack: float, dimension: int
) -> DataFrame:
    """Estimate ball weights, bounded by the exact ones for ``radius - slack`` and ``radius + slack``.

    Points are snapped to a grid first, so the work per grid node does not grow with density.
    """
    require_positive(slack=slack)
    snapped_points = points.withColumn(
        "features", snap_to_grid("features", slack / 2, dimension)
    )
    weights = compute_ball_weights(snapped_points, radius, dimension)
    return weights.withColumnRenamed("ball_weight", "ball_weight_estimate")
