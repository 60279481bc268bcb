"""A multiway merge of front-coded runs (Ng and Kakehi 2008; Bingmann, Eberle and Sanders 2017)."""

from collections.abc import Iterator, Sequence

EXHAUSTED = (-1, b"")


def merge_front_coded(
    runs: Sequence[Iterator[tuple[int, bytes]]],
) -> Iterator[tuple[int, int]]:
    """Merge sorted runs, yielding each string's run index and LCP length with the previous output.

    Each run encodes a string as the exact length of its longest common prefix (LCP) with the
    previous string, plus the remaining suffix. The loser tree stores each loser in the same form,
    relative to the winner of its comparison. The candidate with the longer LCP with the last output
    wins without a byte comparison. Suffixes are compared only on a tie, and their common prefix is
    then stripped from the loser's suffix, so no byte is matched twice.
    """
    if not runs:
        return
    lcp_lengths, suffixes = map(list, zip(*(next(run, EXHAUSTED) for run in runs)))
    n_leaves = len(runs)
    losers: list[int | None] = [None] * n_leaves

    def sift_up(run: int) -> int | None:
        node = (run + n_leaves) >> 1
        while node:
            other_run = losers[node]
            if other_run is None:
                losers[node] = run
                return None
            if lcp_lengths[other_run] > lcp_lengths[run]:
                run, losers[node] = other_run, run
            elif lcp_lengths[other_run] == lcp_lengths[run]:
                low, high = suffixes[run], suffixes[other_run]
                if high < low:
                    run, other_run, low, high = other_run, run, high, low
                    losers[node] = other_run
                if low and low[0] == high[0]:
                    prefix_length = _common_prefix_length(low, high)
                    lcp_lengths[other_run] += prefix_length
                    suffixes[other_run] = high[prefix_length:]
            node >>= 1
        return run

    for run in range(n_leaves):
        winner = sift_up(run)
    while lcp_lengths[winner] >= 0:
        yield winner, lcp_lengths[winner]
        lcp_lengths[winner], suffixes[winner] = next(runs[winner], EXHAUSTED)
        winner = sift_up(winner)


def _common_prefix_length(low: bytes, high: bytes) -> int:
    if high.startswith(low):
        return len(low)
    prefix_length = 1
    while low[prefix_length] == high[prefix_length]:
        prefix_length += 1
    return prefix_length
