"""Near-deduplication of embeddings with p-stable locality-sensitive hashing (Datar et al. 2004).

For unit vectors, high cosine similarity means small Euclidean distance. Each LSH table assigns
vectors to buckets by quantising a few Gaussian projections. Vectors that share a bucket become
candidate pairs and are verified by exact cosine similarity.

Exact duplicates are collapsed first. Bucket sizes are computed from ids alone, so embeddings are
only shuffled to buckets with more than one member. Large buckets are split into square tiles, and
each pair is counted only in the first table where it collides. Tasks emit link counts and a
spanning forest instead of every pair.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcover.errors import InvalidArgumentError
from basketcover.functions.matrices import as_list_array
from basketcover.limits import PAIRING_ROWS
from basketcover.llm.buffers import slice_by_budget, enumerate_counts
from basketcover.llm.documents import join_annotations
from basketcover.operators.batches import (
    Columns,
    to_column_dict,
    map_batches,
    split_groups,
)
from basketcover.operators.graph import connected_components, local_connected_components
from basketcover.operators.skew import join_lookup, salted_join
from basketcover.runtime import materialize, repartition_by_keys

MIN_COSINE = 0.93

# Budget per chunk, in values multiplied or candidate pairs generated.
CHUNK_SIZE = 1 << 20

# Fixed-point scale for projections. Sums of integer products are exact, so every task that hashes
# a vector computes the same cells.
GRID_SCALE = 2.0**20

TILE_KEYS = ["tile_key", "table", "bucket", "low", "high"]


class Hashing(NamedTuple):
    """LSH parameters: ``projections`` per table and bin ``width`` relative to the distance threshold.

    The number of tables is chosen so that a pair exactly at the threshold is missed with
    probability at most ``miss_chance``; closer pairs are missed far less often. By default,
    ``projections`` grows logarithmically with the size of the largest label group, so that each
    vector has about one false-positive collision per table.
    """

    projections: int | None = None
    width: float = 4.0
    miss_chance: float = 1e-3
    seed: int = 0

    def meeting_chance(self, distance: float) -> float:
        """Return the collision probability per projection; ``distance`` 1 is the threshold."""
        ratio = self.width / distance
        correction = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
        return math.erf(ratio / math.sqrt(2)) - correction

    def sized_for(self, n_vectors: int, distance: float) -> "Hashing":
        false_positive_prob = self.meeting_chance(max(2, math.sqrt(2) / distance))
        default_projections = math.ceil(
            math.log(n_vectors + 1) / -math.log(false_positive_prob)
        )
        return self._replace(projections=self.projections or default_projections)

    @property
    def tables(self) -> int:
        collision_prob = self.meeting_chance(1) ** self.projections
        return math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))

    def cells(self, unit_vectors: np.ndarray, distance: float) -> np.ndarray:
        """Return a hash of the quantised projections for each unit vector and table."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        offsets = rng.random(shape)
        multipliers = rng.integers(1 << 62, size=shape) | 1
        directions = np.rint(
            rng.standard_normal((unit_vectors.shape[1], offsets.size)) * GRID_SCALE
        )
        cells = np.empty((len(unit_vectors), self.tables), np.int64)
        for chunk in slice_by_budget(
            np.full(len(unit_vectors), offsets.size), CHUNK_SIZE
        ):
            projected = (
                np.rint(unit_vectors[chunk] * GRID_SCALE) @ directions
            ).reshape(-1, *shape) / GRID_SCALE**2
            bins = np.floor(projected / (self.width * distance) + offsets)
            cells[chunk] = (bins.astype(np.int64) * multipliers).sum(axis=2)
        return cells


def mark_similar_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, hashing: Hashing = Hashing()
) -> DataFrame:
    """Flag near-duplicates by adding ``n_links``, ``component_id`` and ``kept`` to every row.

    Two rows are linked if they have the same ``label`` and ``embedding`` length, and their
    double-precision cosine similarity is at least ``min_cosine``. ``component_id`` is the smallest
    ``vec_id`` in the connected component (nulls last), and rows with that id are marked as kept.

    Rows with a null label are never linked, nor are vectors that are null, empty, all zero or
    contain a null or non-finite value. Duplicate rows link to each other. Other columns pass
    through unless a result column replaces them. Empty input returns an empty result.
    """
    if not -1 < min_cosine < 1 or not 0 < hashing.miss_chance < 1:
        raise InvalidArgumentError(
            "min_cosine must lie within ±1 and miss_chance within 0 and 1"
        )
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    nodes = materialize(
        vectors.filter(is_valid)
        .groupBy(_content_key().alias("content"))
        .agg(F.min("vec_id").alias("lowest_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = materialize(_build_similarity_edges(nodes, min_cosine, hashing))
    degrees = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    duplicate_nodes = materialize(
        nodes.join(degrees.join(connected_components(edges), "node"), "node", "left")
        .filter("copies > 1 OR n_links > 0")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = duplicate_nodes.groupBy("component").agg(
        F.min("lowest_id").alias("component_id")
    )
    annotations = join_lookup(
        duplicate_nodes, materialize(component_ids), ["component"]
    ).selectExpr(
        "content",
        "copies AS listings",
        "zeroifnull(n_links) + copies - 1 AS n_links",
        "component_id",
    )
    return (
        join_annotations(vectors, materialize(annotations), key=_content_key())
        .withColumn("n_links", F.zeroifnull("n_links"))
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _content_key() -> Column:
    return F.struct("label", "embedding")


def _build_similarity_edges(
    nodes: DataFrame, min_cosine: float, hashing: Hashing
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning the similarity graph, with partial ``n_links`` for ``a``."""
    vectors = nodes.selectExpr(
        "node",
        "copies",
        "string(content.label) AS label",
        "content.embedding AS embedding",
    ).withColumn("dimension", F.size("embedding"))
    max_label_count = vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    hashing = hashing.sized_for(max_label_count or 1, _cosine_to_euclidean(min_cosine))
    assignments = _assign_buckets(vectors, min_cosine, hashing)
    join_keys = ["table", "bucket"]
    bucket_sizes = materialize(
        assignments.groupBy(*join_keys)
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    tile_assignments = (
        salted_join(assignments, bucket_sizes, join_keys, bucket_sizes)
        .withColumn("blocks", F.ceil(F.col("size") / PAIRING_ROWS.of(nodes)))
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.expr("explode(sequence(0L, blocks - 1))"))
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
        .select(
            "node", "own", F.xxhash64(*TILE_KEYS[1:]).alias("tile_key"), *TILE_KEYS[1:]
        )
    )
    tiles = repartition_by_keys(
        tile_assignments.join(vectors, "node"), ["tile_key"]
    ).sortWithinPartitions(*TILE_KEYS, "own")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for complete_tiles in _rebatch_by_tile(batches):
            for group in split_groups(complete_tiles, ["dimension"]):
                yield pa.record_batch(_link_similar_pairs(group, min_cosine, hashing))

    return tiles.mapInArrow(verify_candidates, "a bigint, b bigint, n_links bigint")


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = pc.list_flatten(table["embedding"]).to_numpy().reshape(table.num_rows, -1)
    vectors = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_buckets(
    vectors: DataFrame, min_cosine: float, hashing: Hashing
) -> DataFrame:
    """Assign each ``node`` to a ``bucket`` in every LSH ``table``."""

    def compute_signatures(group: pa.Table) -> Iterator[Columns]:
        cells = hashing.cells(_unit_vectors(group), _cosine_to_euclidean(min_cosine))
        yield {**to_column_dict(group), "cells": as_list_array(cells)}

    output_schema = ["node bigint", "label string", "cells array<bigint>"]
    return (
        materialize(
            map_batches(vectors, compute_signatures, output_schema, ["dimension"])
        )
        .select(
            "node", "label", "dimension", F.posexplode("cells").alias("table", "cell")
        )
        .select(
            "node", "table", F.xxhash64("label", "dimension", "cell").alias("bucket")
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows, buffering the last tile of each batch so that no tile is split."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        keys = table["tile_key"].to_numpy()
        last_tile_start = int(np.searchsorted(keys, keys[-1]))
        yield table[:last_tile_start]
        buffered = table[last_tile_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _tile_pairs(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row index pairs within a tile's single block or across its two blocks."""
    keys = np.column_stack([tiles[name].to_numpy() for name in TILE_KEYS])
    low_block, high_block, row_block = (
        tiles[name].to_numpy() for name in ("low", "high", "own")
    )
    tile_ids = np.cumsum(np.append(False, (keys[1:] != keys[:-1]).any(axis=1)))
    ends = np.searchsorted(tile_ids, tile_ids, "right")
    second_block_starts = np.searchsorted(
        2 * tile_ids + (row_block > low_block), 2 * tile_ids + 1
    )
    cross_block_starts = np.where(row_block == low_block, second_block_starts, ends)
    starts = np.where(
        low_block == high_block, np.arange(len(tile_ids)) + 1, cross_block_starts
    )
    for chunk in slice_by_budget(ends - starts, CHUNK_SIZE):
        rows, offsets = enumerate_counts((ends - starts)[chunk])
        yield chunk.start + rows, starts[chunk][rows] + offsets


def _link_similar_pairs(
    tiles: pa.Table, min_cosine: float, hashing: Hashing
) -> Columns:
    nodes, copies, table_ids = (
        tiles[name].to_numpy() for name in ("node", "copies", "table")
    )
    labels = tiles["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    unit_vectors = _unit_vectors(tiles)
    n_rows = len(nodes)
    n_links = np.zeros(n_rows, np.int64)
    roots = np.arange(n_rows)
    for a, b in _tile_pairs(tiles):
        is_match = labels[a] == labels[b]
        for chunk in slice_by_budget(
            np.full(len(a), unit_vectors.shape[1]), CHUNK_SIZE
        ):
            is_match[chunk] &= (
                np.einsum("ij,ij->i", unit_vectors[a[chunk]], unit_vectors[b[chunk]])
                >= min_cosine
            )
        rows, (a, b) = np.unique([a[is_match], b[is_match]], return_inverse=True)
        cells = hashing.cells(unit_vectors[rows], _cosine_to_euclidean(min_cosine))
        a, b = rows[
            _deduplicate_candidate_pairs(
                a, b, np.ascontiguousarray(cells.T), table_ids[rows]
            )
        ]
        np.add.at(n_links, np.append(a, b), copies[np.append(b, a)])
        needs_merge = roots[a] != roots[b]
        roots = local_connected_components(
            n_rows, roots[a[needs_merge]], roots[b[needs_merge]]
        )[roots]
    has_links = n_links > 0
    return {
        "a": nodes[has_links],
        "b": nodes[roots[has_links]],
        "n_links": n_links[has_links],
    }


def _deduplicate_candidate_pairs(
    a: np.ndarray, b: np.ndarray, buckets: np.ndarray, table_ids: np.ndarray
) -> np.ndarray:
    """Keep a pair only if it was generated by the first table in which it collides."""
    unique_pairs = [np.empty((2, 0), np.int64)]
    for table_id, cells in enumerate(buckets):
        collides = cells[a] == cells[b]
        is_source_table = table_ids[a] == table_id
        unique_pairs.append(
            np.stack([a[collides & is_source_table], b[collides & is_source_table]])
        )
        a = a[~collides & ~is_source_table]
        b = b[~collides & ~is_source_table]
    return np.hstack(unique_pairs)
