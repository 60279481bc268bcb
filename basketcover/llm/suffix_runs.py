"""Task-local helpers to front-code sorted suffix runs, merge them and find repeated spans."""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from basketcover.llm.loser_tree import merge_front_coded
from basketcover.llm.suffixes import (
    AHEAD,
    BEHIND,
    N_METADATA_FIELDS,
    WindowShape,
    Suffixes,
    between,
    pad,
    common_prefix_lengths,
    build_sort_keys,
    spans_around,
    include_predecessors,
)

COMPRESSION_LEVEL = 1


def _payload_mask(
    metadata: np.ndarray, lcp: np.ndarray, shape: WindowShape
) -> np.ndarray:
    """Return a mask of the bytes to shuffle: each suffix's left context and its unshared tail."""
    start = np.full(len(metadata), shape.reach)
    width = shape.reach + shape.window
    mask = between(start - metadata[:, BEHIND], start, width)
    mask |= between(start + lcp, start + metadata[:, AHEAD], width)
    return mask


def front_code(
    run: Suffixes, destinations: np.ndarray, shape: WindowShape
) -> Iterator[tuple[int, bytes, bytes]]:
    """Partition a sorted run by destination, yielding (id, header, body) per front-coded run."""
    compress = zstandard.ZstdCompressor(COMPRESSION_LEVEL).compress
    order = np.argsort(destinations, kind="stable")
    destination_ids, offsets = np.unique(destinations[order], return_index=True)
    for destination_id, rows in zip(
        destination_ids.tolist(), np.split(order, offsets[1:])
    ):
        context, metadata = run.take(rows)
        lcp = common_prefix_lengths(context[:, shape.reach :], metadata[:, AHEAD])
        header = np.vstack([metadata.T, lcp])
        body = context[_payload_mask(metadata, lcp, shape)]
        yield destination_id, compress(header.tobytes()), compress(body.tobytes())


class ReceivedRuns:
    """The front-coded runs shuffled to one destination."""

    def __init__(self, runs: pa.Table, shape: WindowShape):
        headers = [
            np.frombuffer(zstandard.decompress(header.as_py()), np.int64).reshape(
                N_METADATA_FIELDS + 1, -1
            )
            for header in runs["header"]
        ]
        self._shape = shape
        self._borders = np.cumsum([0, *(header.shape[1] for header in headers)])
        table = np.hstack(headers).T
        self._facts = table[:, :N_METADATA_FIELDS]
        self._shared = table[:, N_METADATA_FIELDS]
        self._body = b"".join(
            zstandard.decompress(body.as_py()) for body in runs["body"]
        )
        tail_lengths = self._facts[:, AHEAD] - self._shared
        self._tail_ends = np.cumsum(self._facts[:, BEHIND] + tail_lengths)
        self._tail_starts = self._tail_ends - tail_lengths

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge all runs into a suffix array and its longest common prefix (LCP) array."""
        runs = [self._entries(slice(*bounds)) for bounds in pairwise(self._borders)]
        merged = np.fromiter(
            chain.from_iterable(merge_front_coded(runs)), np.int64
        ).reshape(-1, 2)
        order = np.empty(len(merged), np.int64)
        order[np.argsort(merged[:, 0], kind="stable")] = np.arange(len(merged))
        return order, merged[:, 1]

    def _entries(self, run: slice) -> Iterator[tuple[int, bytes]]:
        tail_slices = map(
            slice, self._tail_starts[run].tolist(), self._tail_ends[run].tolist()
        )
        return zip(self._shared[run].tolist(), map(self._body.__getitem__, tail_slices))

    def as_one_run(self) -> Suffixes:
        """Return all suffixes in merged order, with their common prefixes restored."""
        mask = _payload_mask(self._facts, self._shared, self._shape)
        context = np.zeros(mask.shape, np.uint8)
        rows = np.arange(len(mask))
        context[mask] = np.frombuffer(self._body, np.uint8)
        for depth, column in enumerate(context.T[self._shape.reach :]):
            column[:] = column[
                np.maximum.accumulate(np.where(self._shared <= depth, rows, 0))
            ]
        return Suffixes(context, self._facts).take(self.merge()[0])

    def repeated_spans(self) -> np.ndarray:
        """Return the spans of windows shared by at least two suffixes.

        A window starting ``offset`` bytes before its seed is repeated if another suffix matches
        that many bytes to the left and the rest of the window to the right. The merge gives the
        right match lengths; for the left, suffixes with the same seed are also sorted by their
        reversed left context.
        """
        shape = self._shape
        order, lcp = self.merge()
        shares_seed = include_predecessors(lcp >= shape.seed)
        rows = order[shares_seed]
        right_lcp = lcp[shares_seed]
        left_order, left_lcp = self._sort_backwards(
            rows, np.cumsum(right_lcp < shape.seed)
        )

        min_offset = np.full(len(rows), shape.window)
        max_offset = np.full(len(rows), -1)
        for offset in range(shape.reach + 1):
            matches_left = left_lcp >= offset
            in_left_group = include_predecessors(matches_left)
            candidates = left_order[in_left_group]
            right_group_ids = np.cumsum(right_lcp < shape.window - offset)[candidates]
            group_ids = (
                np.cumsum(~matches_left)[in_left_group] * (len(rows) + 1)
                + right_group_ids
            )
            group_order = np.argsort(group_ids, kind="stable")
            is_duplicate = np.diff(group_ids[group_order], prepend=-1) == 0
            repeated = candidates[group_order[include_predecessors(is_duplicate)]]
            min_offset[repeated], max_offset[repeated] = (
                np.minimum(min_offset[repeated], offset),
                offset,
            )
        has_repeat = max_offset >= 0
        right_lengths = shape.window - min_offset
        return spans_around(
            self._facts[rows[has_repeat]],
            max_offset[has_repeat],
            right_lengths[has_repeat],
        )

    def _sort_backwards(
        self, rows: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort by seed and reversed left context; return the order and LCPs (-1 at a new seed)."""
        max_lookback = self._shape.reach
        lengths = self._facts[rows, BEHIND]
        padded = pad(np.frombuffer(self._body, np.uint8), self._shape)
        left_context = sliding_window_view(padded, max_lookback)[
            self._tail_starts[rows], ::-1
        ]
        left_context *= between(np.zeros_like(lengths), lengths, max_lookback)
        order = np.argsort(build_sort_keys(seeds, left_context, lengths), kind="stable")
        lcp = common_prefix_lengths(left_context[order], lengths[order])
        return order, np.where(np.diff(seeds[order], prepend=0) == 0, lcp, -1)
