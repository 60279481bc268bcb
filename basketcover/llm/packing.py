"""Pack token pieces into training sequences by best-fit vector bin packing (Panigrahy et al. 2011).

Each sequence has three capacity limits: tokens, documents and attention cost (the sum of squared
piece lengths). Pieces are processed in descending length order. Among the sequences that satisfy
all three limits, each piece is assigned to the one with the smallest weighted residual norm after
placement.

Piece lengths are hash-partitioned by row ID into shards that are packed in parallel. Each shard has
a similar length distribution, so packing efficiency is close to that of packing the whole corpus.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import InvalidArgumentError, require_at_least
from basketcover.llm.documents import temp_column_name
from basketcover.llm.tokens import tokenize_into_pieces
from basketcover.operators.batches import Columns, map_groups
from basketcover.runtime import materialize

PIECES_PER_SHARD = 20_000


class SequenceCapacity(NamedTuple):
    """Per-sequence capacity limits and the weight of each dimension in the residual norm."""

    tokens: int
    documents: int
    attention: int
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.attention))


def split_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: SequenceCapacity
) -> DataFrame:
    """Tokenize ``docs`` and split them into pieces that each fit in an empty sequence."""
    return tokenize_into_pieces(docs, tokenizer_file, eos_id, capacity.longest_piece)


def pack_pieces(
    pieces: DataFrame, capacity: SequenceCapacity, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Only ``length`` is read, with null treated as 0; an oversized piece raises an error. Duplicate
    rows are packed independently. Ties are broken by earliest row and earliest sequence, so the
    result depends on input order and partitioning. Other columns, such as ``ids``, are preserved
    unless an output column overwrites them. Empty input returns an empty result.
    """
    require_at_least(1, shard_pieces=shard_pieces, capacity=min(capacity[:3]))
    row_id_col = temp_column_name()
    pieces = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    n_pieces, max_length = indexed.agg(F.count("*"), F.max("length")).first()
    if (max_length or 0) > capacity.longest_piece:
        raise InvalidArgumentError(
            f"a piece of {max_length} tokens does not fit {capacity}"
        )

    def pack_shard(shard: pa.Table) -> Iterator[Columns]:
        shard = shard.sort_by([("length", "descending"), (row_id_col, "ascending")])
        sequence_ids, offsets = vector_best_fit(
            shard["length"].fill_null(0).to_numpy(), capacity
        )
        base_id = shard["shard"][0].as_py() << 32
        yield {
            row_id_col: shard[row_id_col],
            "sequence_id": base_id + sequence_ids,
            "offset": offsets,
        }

    n_shards = max(1, math.ceil(n_pieces / shard_pieces))
    lengths = indexed.select(
        row_id_col,
        "length",
        F.pmod(F.xxhash64(row_id_col), F.lit(n_shards)).alias("shard"),
    )
    output_fields = [f"{row_id_col} bigint", "sequence_id bigint", "offset bigint"]
    assignments = materialize(
        map_groups(lengths, pack_shard, output_fields, ["shard"]).drop("shard")
    )
    return indexed.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.expr(
                "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def vector_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their sequence IDs and offsets. Runs on executors."""
    limits = np.array(capacity[:3], np.int64)
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    # Track the open sequences and their remaining capacity.
    open_ids = np.empty(len(lengths), np.int64)
    remaining = np.empty((3, len(lengths)), np.int64)
    n_open = n_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(remaining[0, :n_open] >= length)
        residuals = remaining[:, candidates] - demand[:, None]
        fits = (residuals >= 0).all(axis=0)
        if fits.any():
            norms = weights @ residuals[:, fits].astype(float) ** 2
            best = candidates[fits][norms.argmin()]
            sequence_ids[i], offsets[i] = (
                open_ids[best],
                capacity.tokens - remaining[0, best],
            )
            remaining[:, best] -= demand
        else:
            sequence_ids[i], offsets[i] = n_sequences, 0
            if (demand < limits).all():
                open_ids[n_open], remaining[:, n_open] = n_sequences, limits - demand
                n_open += 1
            n_sequences += 1
    return sequence_ids, offsets
