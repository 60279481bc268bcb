"""NumPy views of Arrow text columns, for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls count as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``budget``; an oversized item gets its own slice."""
    cumulative_costs, start = np.cumsum(costs), 0
    while start < len(costs):
        cost_limit = cumulative_costs[start] - costs[start] + budget
        stop = max(
            start + 1, int(np.searchsorted(cumulative_costs, cost_limit, "right"))
        )
        yield slice(start, stop)
        start = stop


def enumerate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every index pair ``(i, j)`` with ``j < counts[i]``, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )
