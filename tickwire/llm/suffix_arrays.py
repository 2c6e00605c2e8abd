"""Per-shard suffix arrays: construction, pattern search and longest previous factors."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickwire.llm.ragged import run_start_indices, run_start_mask

WILDCARD = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be non-negative.

    Uses Larsson-Sadakane prefix doubling: each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order, tied = np.arange(size), np.arange(size)
    # The empty suffix at the end has rank 0.
    ranks = np.append(symbols.astype(np.int64) + 1, 0)
    depth = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + depth, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = suffixes
        ranks[suffixes] = tied[run_start_indices(is_run_start)] + 1
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        depth *= 2
    return order


def equal_ranges(
    symbols: np.ndarray, order: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open range of suffixes in `order` that start with each row of `patterns`.

    Patterns may be right-padded with `WILDCARD`.
    """
    width = patterns.shape[1]
    prefixes = sliding_window_view(
        np.append(symbols, np.full(width, WILDCARD, symbols.dtype)), width
    )

    def bisect(patterns: np.ndarray, inclusive: bool) -> np.ndarray:
        """Count the suffixes that sort before each pattern, plus those that match it if `inclusive`."""
        rows = np.arange(len(patterns))
        counts = np.zeros(len(patterns), np.int64)
        for bit in reversed(range(len(order).bit_length())):
            candidates = np.minimum(counts + (1 << bit), len(order))
            differences = (prefixes[order[candidates - 1]] - patterns) * (
                patterns != WILDCARD
            )
            first_difference = differences[rows, (differences != 0).argmax(axis=1)]
            counts = np.where(first_difference < inclusive, candidates, counts)
        return counts

    return bisect(patterns, False), bisect(patterns, True)


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or 0 for the first row."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), dtype=bool)
    np.not_equal(rows[1:], rows[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    previous = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        active = active[lengths[active] >= min_length]
        active = active[positions[previous[active]] >= positions[active]]
        skipped = previous[active]
        lengths[active], previous[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            previous[skipped],
        )
    return np.where(lengths >= min_length, lengths, 0)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of the longest prefix that each sorted suffix shares with a suffix at a smaller position.

    The best match is the previous or next smaller position in suffix order (Crochemore and Ilie, 2008). `lcp` is the
    output of `common_prefix_lengths`. Factors shorter than `min_length`, which must be positive, are returned as 0.
    """
    left_lengths = _match_with_previous_smaller(positions, lcp, min_length)
    right_lengths = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    return np.maximum(left_lengths, right_lengths[::-1])
