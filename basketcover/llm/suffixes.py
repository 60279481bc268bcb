"""Task-local suffix sampling and sorting, covering every window of a text.

A *window* is a substring of the minimum duplicate length. Its *seed* (minimizer) is the short
substring in it with the lowest hash, so equal windows have their seed at the same offset
(winnowing; Schleimer, Wilkerson and Aiken 2003). Adjacent windows usually share a seed. One suffix
per seed, with the bytes its windows span on either side, therefore covers every window of the text.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from basketcover.llm.buffers import enumerate_counts

# Column indices of ``Suffixes.facts``. The first three columns form the document key.
DOCUMENT = slice(0, 3)
POSITION = 3
BEHIND = 4
AHEAD = 5
ROUTE = 6
N_METADATA_FIELDS = 7

# Windows hashed per chunk, sized so that the arrays fit in the CPU cache.
CHUNK_SIZE = 1 << 15
POSITION_MASK = np.uint64((1 << 16) - 1)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowShape(NamedTuple):
    """Window and seed lengths in bytes."""

    window: int
    seed: int

    @property
    def reach(self) -> int:
        """The maximum number of bytes that can precede the seed within a window."""
        return self.window - self.seed


class Suffixes(NamedTuple):
    """Context bytes and metadata (``facts``), with one row per suffix.

    Each suffix starts at column ``reach`` of ``context``; unused bytes are 0.
    """

    context: np.ndarray
    facts: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Suffixes":
        return Suffixes(self.context[indices], self.facts[indices])


def between(low: np.ndarray, high: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the columns in ``[low, high)`` for each row."""
    columns = np.arange(width, dtype=np.int16)
    return (columns >= low.astype(np.int16)[:, None]) & (
        columns < high.astype(np.int16)[:, None]
    )


def build_sort_keys(*parts: np.ndarray) -> np.ndarray:
    """Pack byte matrices and non-negative integers into one order-preserving key per row."""
    as_bytes = [
        p if p.ndim == 2 else p.astype(">u4")[:, None].view(np.uint8) for p in parts
    ]
    packed = np.ascontiguousarray(np.hstack(as_bytes))
    return packed.view(f"S{packed.shape[1]}").ravel()


def common_prefix_lengths(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=differs[1:, :-1])
    return np.minimum(differs.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1)))


def include_predecessors(matches_previous: np.ndarray) -> np.ndarray:
    """Extend a mask of rows that match the previous row to rows that match either neighbour."""
    matches_neighbour = matches_previous.copy()
    matches_neighbour[:-1] |= matches_previous[1:]
    return matches_neighbour


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first ^ (first >> np.uint64(29))) + second) * HASH_MULTIPLIER


def choose_seeds(
    data: np.ndarray, offsets: np.ndarray, doc_keys: np.ndarray, shape: WindowShape
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the seed offsets in ``data`` and their suffix metadata, one chunk at a time."""
    last_starts = offsets[1:] - shape.window
    boundaries = np.union1d(offsets, last_starts + 1)
    for start in range(0, len(data) - shape.window + 1, CHUNK_SIZE):
        chunk = data[start : start + CHUNK_SIZE + shape.window - 1]
        words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,))
        hashes = _widen_windows(words * HASH_MULTIPLIER, 8, shape.seed, _combine_hashes)
        indexed_hashes = (hashes & ~POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _widen_windows(indexed_hashes, 1, shape.reach + 1, np.minimum)

        chunk_boundaries = (
            boundaries[
                slice(*np.searchsorted(boundaries, [start, start + len(minimizers)]))
            ]
            - start
        )
        changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        edges = np.unique(
            np.concatenate([[0, len(minimizers)], changes, chunk_boundaries])
        )
        doc_indices = np.searchsorted(offsets, start + edges[:-1], "right") - 1
        in_bounds = start + edges[:-1] <= last_starts[doc_indices]
        first = edges[:-1][in_bounds]
        last = edges[1:][in_bounds] - 1
        doc_indices = doc_indices[in_bounds]

        seeds = (minimizers[first] & POSITION_MASK).view(np.int64)
        partition_keys = (
            _combine_hashes(hashes[seeds], hashes[seeds]) >> np.uint64(8)
        ).view(np.int64)
        span_columns = [
            start + seeds - offsets[doc_indices],
            seeds - first,
            last + shape.window - seeds,
        ]
        yield start + seeds, np.column_stack(
            [doc_keys[doc_indices], *span_columns, partition_keys]
        )


def extract_suffixes(
    padded: np.ndarray, starts: np.ndarray, metadata: np.ndarray, shape: WindowShape
) -> Suffixes:
    """Extract the suffixes at ``starts`` from a buffer returned by ``pad``."""
    width = shape.reach + shape.window
    context = sliding_window_view(padded, width)[starts]
    context *= between(
        shape.reach - metadata[:, BEHIND], shape.reach + metadata[:, AHEAD], width
    )
    return Suffixes(context, metadata)


def pad(data: np.ndarray, shape: WindowShape) -> np.ndarray:
    return np.pad(data, (shape.reach, shape.window))


def expand_to_windows(suffixes: Suffixes, shape: WindowShape) -> Suffixes:
    """Return one suffix per window, with the full window's hash as its partition key."""
    context, metadata = suffixes
    row_indices, window_offsets = enumerate_counts(
        metadata[:, BEHIND] + metadata[:, AHEAD] - shape.window + 1
    )
    metadata = metadata[row_indices]
    seed_offsets = metadata[:, BEHIND] - window_offsets
    metadata[:, POSITION] -= seed_offsets
    metadata[:, BEHIND], metadata[:, AHEAD] = 0, shape.window
    starts = row_indices * context.shape[1] + shape.reach - seed_offsets
    windows = extract_suffixes(pad(context.ravel(), shape), starts, metadata, shape)
    metadata[:, ROUTE] = [xxhash.xxh3_64_intdigest(row) >> 8 for row in windows.context]
    return windows


def rebatch_suffixes(batches: Iterable[Suffixes], size: int) -> Iterator[Suffixes]:
    """Concatenate ``batches`` into batches of at least ``size`` rows; the last may be smaller."""
    buffer, count = [], 0

    def flush() -> Suffixes:
        combined = Suffixes(*map(np.concatenate, zip(*buffer)))
        buffer.clear()
        return combined

    for batch in batches:
        buffer.append(batch)
        count += len(batch.facts)
        if count >= size:
            count = 0
            yield flush()
    if count:
        yield flush()


def sort_and_deduplicate(
    suffixes: Suffixes, shape: WindowShape
) -> tuple[Suffixes, np.ndarray]:
    """Return the sorted distinct suffixes and the spans of those that occur more than once."""
    context, metadata = suffixes
    left_context, right_context = np.hsplit(context, [shape.reach])
    keys = build_sort_keys(
        right_context, metadata[:, AHEAD], left_context, metadata[:, BEHIND]
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    is_duplicate = np.concatenate([[False], keys[1:] == keys[:-1]])
    duplicates = metadata[order[include_predecessors(is_duplicate)]]
    return suffixes.take(order[~is_duplicate]), spans_around(
        duplicates, duplicates[:, BEHIND], duplicates[:, AHEAD]
    )


def spans_around(
    metadata: np.ndarray, bytes_before: np.ndarray, bytes_after: np.ndarray
) -> np.ndarray:
    """Return merged (document key, start, end) spans around the suffix positions."""
    positions = metadata[:, POSITION]
    spans = np.column_stack(
        [metadata[:, DOCUMENT], positions - bytes_before, positions + bytes_after]
    )
    if not len(spans):
        return spans
    spans = spans[np.lexsort(spans.T[::-1])]
    is_new_doc = (spans[:, DOCUMENT] != np.roll(spans[:, DOCUMENT], 1, axis=0)).any(
        axis=1
    )
    # Offset each document into its own range so that spans never merge across documents.
    doc_offsets = np.cumsum(is_new_doc) << 32
    first_indices, ends = merge_intervals(
        spans[:, -2] + doc_offsets, spans[:, -1] + doc_offsets
    )
    return np.column_stack(
        [spans[first_indices, :-1], ends - doc_offsets[first_indices]]
    )


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge intervals sorted by start, returning each merged run's first index and end position."""
    first_indices = np.flatnonzero(
        np.append(True, starts[1:] > np.maximum.accumulate(ends)[:-1])
    )
    return first_indices, np.maximum.reduceat(ends, first_indices)
