"""SimHash near-deduplication (Charikar 2002) using meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance r share a variant that is within floor(r/2) bit flips of
one and ceil(r/2) of the other. Each fingerprint therefore emits all variants within half the
radius, equal variants are grouped, and the colliding pairs are deduplicated and verified.

A variant's shuffle key is its lowest bits, called its *cell*. A fingerprint's variants in one cell
are shuffled as a single row and expanded afterwards, which reduces the 2,081 variants needed for
distance 3 to a few dozen rows. Cells skewed by near-duplicates are split on additional bits.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.limits import TASK_ROWS
from basketcover.llm.documents import (
    join_annotations,
    doc_key,
    mark_canonical_docs,
    filter_canonical_docs,
)
from basketcover.operators.batches import Columns, map_groups
from basketcover.operators.graph import connected_components, local_connected_components
from basketcover.operators.skew import broadcast_if_small, join_lookup
from basketcover.runtime import materialize, union_all

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Maximum number of variants a cell may expand to, per row of the task row budget.
VARIANTS_PER_TASK_ROW = 640
CELL_SPLIT_BITS = 8
# Number of hashes or variants processed in memory at a time.
CHUNK_SIZE = 1 << 16


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add a 64-bit ``fingerprint``, ``component_id`` and ``kept`` to every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ``doc_id`` in the connected component (nulls last), and that
    document is kept. Texts are not truncated. Null and blank texts get fingerprint 0 and are linked
    like any other. Rows with the same id and text get the same result. Other columns pass through
    unless a result column replaces them. Empty input returns an empty result.
    """
    annotations = _resolve_duplicates(docs, shingle_words, max_distance)
    output_cols = ["fingerprint", "keep_id AS component_id", "kept"]
    return join_annotations(
        docs, materialize(annotations.selectExpr("doc_key", "listings", *output_cols))
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one unchanged row per component found by ``mark_near_duplicates``."""
    return filter_canonical_docs(
        docs, _resolve_duplicates(docs, shingle_words, max_distance)
    )


def _resolve_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    doc_fingerprints = materialize(
        docs.select(doc_key(), simhash("text", shingle_words).alias("fingerprint"))
        .groupBy("doc_key", "fingerprint")
        .agg(F.count("*").alias("listings"))
    )
    components = connected_components(link_fingerprints(doc_fingerprints, max_distance))
    groups = components.toDF("fingerprint", "group")
    labelled = join_lookup(doc_fingerprints, groups, ["fingerprint"], "left")
    grouped = labelled.withColumn("group", F.coalesce("group", "fingerprint"))
    return mark_canonical_docs(materialize(grouped), ["group"])


def simhash(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in over half the XXH64 hashes of the text's word shingles.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    require_at_least(1, shingle_words=shingle_words)

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(F.col(text_col).cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    hash_bytes = np.fromiter(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hash_bytes), CHUNK_SIZE):
        bit_counts += (
            np.unpackbits(hash_bytes[start : start + CHUNK_SIZE])
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.int32)
        )
    return np.packbits(2 * bit_counts > len(hash_bytes)).tobytes()


def link_fingerprints(df: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return edges (``a``, ``b``) between ``fingerprint`` values, as one spanning forest per cell.

    The edges give the same connected components as linking all pairs within ``max_distance`` bits.
    """
    require_at_least(0, max_distance=max_distance)
    fingerprints = materialize(df.select("fingerprint").distinct())
    cells = union_all(_replicate_to_cells(fingerprints, math.ceil(max_distance / 2)))
    link_cell = partial(_link_collisions, max_distance)
    return map_groups(
        cells, link_cell, ["a bigint", "b bigint"], ["fixed", "cell"]
    ).select("a", "b")


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, flips) for flips in range(radius + 1))


def _flip_masks(bits: range, radius: int) -> np.ndarray:
    bit_masks = [1 << bit for bit in bits]
    masks = [
        sum(combo)
        for flips in range(radius + 1)
        for combo in combinations(bit_masks, flips)
    ]
    return np.array(masks, np.uint64)


def _replicate_to_cells(fingerprints: DataFrame, radius: int) -> Iterator[DataFrame]:
    """Replicate each ``fingerprint`` to every ``cell`` that its Hamming ball intersects.

    Oversized cells are split to bound their load. ``variant`` holds the flips within the cell's
    ``fixed`` lowest bits; flips in the remaining bits are enumerated later.
    """
    max_load = TASK_ROWS.of(fingerprints) * VARIANTS_PER_TASK_ROW
    target_cells = (
        2
        * fingerprints.count()
        * _hamming_ball_size(FINGERPRINT_BITS, radius)
        // max_load
    )
    variants = fingerprints.withColumn("variant", F.col("fingerprint"))
    bits = range(min(FINGERPRINT_BITS, max(1, target_cells.bit_length())))
    remaining_flips = radius - F.expr("bit_count(fingerprint ^ variant)")
    while True:
        masks = [
            F.lit(_flip_masks(bits, flips).view(np.int64))
            for flips in range(radius + 1)
        ]
        variants = (
            variants.withColumn("mask", F.explode(F.array(*masks)[remaining_flips]))
            .selectExpr(
                "fingerprint", "variant ^ mask AS variant", f"{bits.stop} AS fixed"
            )
            .withColumn("cell", F.shiftleft("variant", FINGERPRINT_BITS - bits.stop))
        )
        row_load = F.lit(
            [
                _hamming_ball_size(FINGERPRINT_BITS - bits.stop, flips)
                for flips in range(radius + 1)
            ]
        )[remaining_flips]
        cell_loads = variants.groupBy("cell").agg(F.sum(row_load).alias("load"))
        oversized_cells = materialize(
            cell_loads.filter(F.col("load") > max_load).select("cell")
        )
        if bits.stop == FINGERPRINT_BITS or not oversized_cells.count():
            yield variants
            return
        oversized_cells = broadcast_if_small(oversized_cells)
        yield variants.join(oversized_cells, "cell", "left_anti")
        variants = materialize(variants.join(oversized_cells, "cell", "left_semi"))
        bits = range(bits.stop, min(FINGERPRINT_BITS, bits.stop + CELL_SPLIT_BITS))


def _link_collisions(max_distance: int, cell: pa.Table) -> Iterator[Columns]:
    """Link all fingerprints that share a variant to one whose smaller Hamming ball contains it."""
    fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
    variants = cell["variant"].to_numpy().view(np.uint64)
    flips_used = np.bitwise_count(fingerprints ^ variants)
    free_bits = range(cell["fixed"][0].as_py(), FINGERPRINT_BITS)

    def expand_variants(radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for flips in range(radius + 1):
            masks = _flip_masks(free_bits, radius - flips)
            rows = np.flatnonzero(flips_used == flips)
            for chunk in np.array_split(rows, len(rows) * len(masks) // CHUNK_SIZE + 1):
                yield np.repeat(chunk, len(masks)), (
                    variants[chunk, None] ^ masks
                ).ravel()

    build_rows, build_variants = map(
        np.concatenate, zip(*expand_variants(max_distance // 2))
    )
    if not len(build_variants):
        return
    unique_variants, first_indices = np.unique(build_variants, return_index=True)
    representatives = build_rows[first_indices]
    lookup = _PrefilteredLookup(unique_variants)
    num_rows = len(fingerprints)
    collisions = []
    for probe_rows, probe_variants in expand_variants(math.ceil(max_distance / 2)):
        matched, positions = lookup.find(probe_variants)
        collisions.append(
            np.unique(probe_rows[matched] * num_rows + representatives[positions])
        )
    a, b = np.divmod(np.unique(np.concatenate(collisions)), num_rows)
    is_match = (a != b) & (
        np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
    )
    roots = local_connected_components(num_rows, a[is_match], b[is_match])
    signed = fingerprints.view(np.int64)
    is_non_root = roots != np.arange(num_rows)
    yield {"a": signed[is_non_root], "b": signed[roots[is_non_root]]}


class _PrefilteredLookup:
    """Sorted-array lookup with a hash prefilter that skips binary search for most absent values."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._slot_bits = len(values).bit_length() + 4
        self._sieve = np.zeros(1 << self._slot_bits, bool)
        self._sieve[self._slots(values)] = True

    def _slots(self, values: np.ndarray) -> np.ndarray:
        hashes = values * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(FINGERPRINT_BITS - self._slot_bits)).view(np.int64)

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching ``queries`` and their positions in the sorted values."""
        candidates = np.flatnonzero(self._sieve[self._slots(queries)])
        positions = np.searchsorted(self._values, queries[candidates]).clip(
            max=len(self._values) - 1
        )
        is_present = self._values[positions] == queries[candidates]
        return candidates[is_present], positions[is_present]
