"""Task-local grouping and top-k selection on sorted batches."""

import numpy as np
import pyarrow as pa


def factorize(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return an integer code per value, and the unique values in order of first appearance."""
    encoded = values.combine_chunks().dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def is_interior_group(groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Flag all groups of a sorted batch except the first and last, which may span batches."""
    return (groups > 0) & (groups < n_groups - 1)


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the top ``count`` scores per group, breaking ties by lowest ID."""
    order = np.lexsort((ids, -scores, groups))
    groups = groups[order]
    in_top_k = np.ones(len(order), bool)
    in_top_k[count:] = groups[count:] != groups[:-count]
    return order[in_top_k]
