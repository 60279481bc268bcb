"""Tokenization of documents into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketcover.errors import require_at_least
from basketcover.llm.buffers import slice_by_budget, enumerate_counts, to_utf8_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 4096


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int
) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit numbers).

    A document is the ids of its whole text, then ``end_id``; a null or empty text is that id alone.
    Only a longer one than ``max_tokens`` is cut, so that all pieces but the first are full. Each
    row gives its own pieces, also if its id is null or the row repeats. Other columns are ignored.
    The file is read where the application starts, so executors need no copy of it.
    """
    require_at_least(1, max_tokens=max_tokens)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    by_word = _respects_word_boundaries(json.loads(definition))
    # A worker keeps a broadcast value between its tasks, and so the words that its encoder knows.
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "encoder" not in shared.value:
                shared.value["encoder"] = _CachingEncoder(
                    shared.value["definition"], by_word
                )
            encoder = shared.value["encoder"]
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for some in slice_by_budget(sizes, SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][some])
                ids = np.insert(ids, offsets[1:], end_id)
                counts = np.diff(offsets) + 1
                yield _split_into_pieces(batch["doc_id"][some], ids, counts, max_tokens)

    columns = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, columns
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, size: int
) -> pa.RecordBatch:
    documents, pieces = enumerate_counts(-(-counts // size))
    first_length = (counts[documents] - 1) % size + 1
    lengths = np.where(pieces == 0, first_length, size)
    borders = pa.py_buffer(4 * np.append(0, np.cumsum(lengths)))
    buffers = [None, borders, pa.py_buffer(ids.astype("<u4", copy=False))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(documents),
            "piece": pieces.astype(np.int32),
            "start": first_length + pieces * size - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(pieces), buffers).cast(
                pa.binary()
            ),
        }
    )


def _respects_word_boundaries(definition: dict) -> bool:
    """Whether no token can depend on text across a border from a word to white space."""
    splitter = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in definition.get("added_tokens", [])
        )
    )


class _CachingEncoder:
    """A tokenizer that encodes each distinct word once, where that gives the same ids."""

    def __init__(self, definition: str, by_word: bool):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets between them."""
        data, offsets = to_utf8_buffer(texts)
        is_border = (
            _word_end_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_border[offsets] = True
        borders = np.flatnonzero(is_border)
        buffers = [None, pa.py_buffer(borders), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, buffers)
        coded = words.dictionary_encode()
        ids = self._ids_of(coded.dictionary).take(coded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(borders, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        places = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        unknown = np.flatnonzero(places < 0)
        places[unknown] = len(self._words) + np.arange(len(unknown))
        new_words, new_ids = words.take(unknown), []
        for some in batched(new_words.to_numpy(zero_copy_only=False), WORDS_PER_CALL):
            texts = [word.decode(errors="replace") for word in some]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            new_ids.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(places)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """A mask of the positions where a space or line end follows what is surely no white space."""
    after_visible = np.zeros(len(data) + 1, bool)
    after_visible[1:] = (data > 0x20) & (data < 0x7F)
    # These lead bytes begin U+00C0 to U+07FF, none of which is white space.
    after_visible[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return after_visible & np.append((data == 0x20) | (data == 0x0A), True)
