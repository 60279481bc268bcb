import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from basketcover.errors import InvalidArgumentError
from basketcover.llm import queries
from basketcover.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_pieces,
    vector_best_fit,
)
from basketcover.llm.tokens import tokenize_into_pieces, tokenizer_path
from basketcover.runtime import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


def expected_pieces(rows, file_name, size):
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -size))):
            start = max(0, end - size)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        lengths = [piece.length for piece in pieces]
        assert [piece.offset for piece in pieces] == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert sum(length**2 for length in lengths) <= capacity.attention
    return sequences


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(spark, file_name):
    rng = random.Random(0)
    fragments = [
        *"  \n\n\t\r\x00\x1c\x85\xa0 　é語😀.1",
        "'s",
        "'",
        "the",
        "<|endoftext|>",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 40))) for i in range(600)
    ] + edge_case_rows()
    pieces = tokenize_into_pieces(
        create_documents_df(spark, rows), tokenizer_path(file_name), 2, 16
    ).collect()
    assert Counter(map(tuple, pieces)) == Counter(expected_pieces(rows, file_name, 16))


def test_weights_select_among_feasible_sequences():
    lengths = np.array([8, 3, 3, 1])
    by_tokens, _ = vector_best_fit(
        lengths, SequenceCapacity(10, 4, 100, weights=(1, 0, 0))
    )
    by_documents, _ = vector_best_fit(
        lengths, SequenceCapacity(10, 4, 100, weights=(0, 1, 0))
    )
    assert (by_tokens.tolist(), by_documents.tolist()) == ([0, 1, 1, 0], [0, 1, 1, 1])


def naive_best_fit(lengths, capacity):
    """Return the best-fit sequence index for each piece by scanning all sequences."""

    def compute_residuals(piece_lengths):
        usage = (
            sum(piece_lengths),
            len(piece_lengths),
            sum(length**2 for length in piece_lengths),
        )
        return [(limit - used) / limit for limit, used in zip(capacity, usage)]

    sequences, assignments = [], []
    for length in lengths:
        candidates = [
            (
                sum(
                    weight * residual**2
                    for weight, residual in zip(capacity.weights, residuals)
                ),
                sequence_id,
            )
            for sequence_id, piece_lengths in enumerate(sequences)
            if min(residuals := compute_residuals([*piece_lengths, length])) >= 0
        ]
        if not candidates:
            sequences.append([])
        assignments.append(min(candidates, default=(0, len(sequences) - 1))[1])
        sequences[assignments[-1]].append(length)
    return assignments


@pytest.mark.parametrize("documents, attention", [(50, 2500), (2, 2500), (50, 900)])
def test_packing_respects_capacity_with_low_sharding_overhead(
    spark, documents, attention
):
    capacity = SequenceCapacity(50, documents, attention)
    lengths = sorted(random.Random(1).choices(range(1, 31), k=500), reverse=True)
    unsharded_assignments = naive_best_fit(lengths, capacity)
    assert (
        vector_best_fit(np.array(lengths), capacity)[0].tolist()
        == unsharded_assignments
    )
    pieces_df = create_local_df(
        spark, enumerate(lengths), "doc_id bigint, length bigint"
    )
    rows = pack_pieces(pieces_df, capacity, shard_pieces=150).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    assert len(validate_sequences(rows, capacity)) <= 1.05 * len(
        set(unsharded_assignments)
    )


def test_edge_case_rows_are_preserved_in_assembled_sequences(spark):
    pieces_df = queries.build_training_pieces(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows()), "ids")
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset"), queries.SEQUENCE_CAPACITY
    )
    rows = packed_df.collect()
    assert_extra_columns_preserved(rows)
    expected = expected_pieces(edge_case_rows(), queries.TOKENIZER_FILE, 1024)
    assert Counter(row[:5] for row in rows) == Counter(expected)
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    sequences = validate_sequences(rows, queries.SEQUENCE_CAPACITY)
    assert assembled == {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_empty_table_null_length_and_oversized_piece(spark):
    assert pack_pieces(
        queries.build_training_pieces(create_documents_df(spark, [])),
        queries.SEQUENCE_CAPACITY,
    ).isEmpty()
    pieces_df = create_local_df(spark, [(None,), (5,)], "length bigint")
    assert {
        row.offset
        for row in pack_pieces(pieces_df, SequenceCapacity(9, 9, 81)).collect()
    } == {0, 5}
    with pytest.raises(InvalidArgumentError):
        pack_pieces(pieces_df, SequenceCapacity(9, 9, 24))


def test_query_matches_reference_and_packs_efficiently(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    pieces = list(
        expected_pieces(zip(docs["doc_id"], docs["text"]), "byte_bpe_50k.json", 1024)
    )
    rows = queries.packed_pieces(spark, f"{data_root}/sf0.001").collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    min_sequences = sum(piece[3] for piece in pieces) / 1024
    assert (
        len(validate_sequences(rows, SequenceCapacity(1024, 1024, 1024**2)))
        <= 1.02 * min_sequences
    )
