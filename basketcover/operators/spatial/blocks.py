"""Pack neighbouring locations into single-row blocks that are cheap to copy, store and rescan.

A block's ``point_id`` and ``features`` come from its most central location, and all members are
within ``reach`` of it. Members are stored in the ``ids``, ``coordinates`` and ``weights`` arrays.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketcover.functions.boxes import split_into_blocks
from basketcover.functions.matrices import as_list_array, as_matrix, row_norms, take
from basketcover.operators.batches import (
    Columns,
    to_column_dict,
    column_ddl,
    map_batches,
    map_groups,
)
from basketcover.operators.spatial.tiling import Tiling

MEMBER_COLUMNS = ["ids", "coordinates", "weights"]


def pack_tiles(tiling: Tiling, size: int) -> DataFrame:
    """Pack each tile's locations into blocks of at most ``size`` members."""
    schema = _block_columns(tiling.locations)
    return map_groups(tiling.locations, partial(_pack, size), schema, tiling.keys)


def split_blocks(blocks: DataFrame, size: int, by: Sequence[str]) -> DataFrame:
    """Split each block into blocks of at most ``size`` members."""

    def split_batch(batch: pa.Table) -> Iterator[Columns]:
        for row in range(batch.num_rows):
            yield from _pack(size, unpack(batch.slice(row, 1)))

    return map_batches(blocks, split_batch, _block_columns(blocks), by)


def explode_members(blocks: DataFrame, dimension: int, by: Sequence[str]) -> DataFrame:
    """Explode blocks into one row per member, with ``point_id``, ``features`` and ``weight``."""
    features_expr = (
        f"slice(coordinates, _place * {dimension} + 1, {dimension}) AS features"
    )
    exploded = blocks.selectExpr(
        *by, *MEMBER_COLUMNS, "posexplode(ids) AS (_place, point_id)"
    )
    return exploded.selectExpr(
        *by, "point_id", features_expr, "weights[_place] AS weight"
    )


def unpack(blocks: pa.Table) -> pa.Table:
    """Flatten Arrow blocks into one row per member, in block order. Runs inside a task."""
    ids, coordinates, weights = (
        pc.list_flatten(blocks[name]) for name in MEMBER_COLUMNS
    )
    features = as_list_array(coordinates.to_numpy().reshape(len(ids), -1))
    return pa.table({"point_id": ids, "features": features, "weight": weights})


def _block_columns(df: DataFrame) -> list[str]:
    id_type = dict(df.dtypes)["point_id"]
    return [
        *column_ddl(df, ["point_id", "features"]),
        "reach double",
        f"lowest_id {id_type}",
        f"ids array<{id_type}>",
        "coordinates array<double>",
        "weights array<bigint>",
    ]


def _pack(size: int, locations: pa.Table) -> Iterator[Columns]:
    locations = locations.select(["point_id", "features", "weight"]).sort_by("point_id")
    blocks = list(split_into_blocks(as_matrix(locations["features"]), size))
    locations = locations.take(np.concatenate(blocks))
    points = as_matrix(locations["features"])
    ids = locations["point_id"].combine_chunks()
    offsets = np.cumsum([0, *map(len, blocks)], dtype=np.int32)
    block_idx = np.repeat(np.arange(len(blocks)), np.diff(offsets))
    starts = offsets[:-1]
    midpoints = (
        np.minimum.reduceat(points, starts) / 2
        + np.maximum.reduceat(points, starts) / 2
    )
    center_idx = np.lexsort((row_norms(points - midpoints[block_idx]), block_idx))[
        starts
    ]
    yield {
        **to_column_dict(locations.take(center_idx)),
        "reach": np.maximum.reduceat(
            row_norms(points - take(points, center_idx[block_idx])), starts
        ),
        "lowest_id": ids.take(starts),
        "ids": pa.ListArray.from_arrays(offsets, ids),
        "coordinates": pa.ListArray.from_arrays(
            offsets * points.shape[1], points.ravel()
        ),
        "weights": pa.ListArray.from_arrays(
            offsets, locations["weight"].combine_chunks()
        ),
    }
