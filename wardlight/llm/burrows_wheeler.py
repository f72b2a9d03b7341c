"""Find long repeated substrings in a block of bytes or words using a suffix array and Burrows-Wheeler transform.

The LCP array follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013), but is capped at the required match length.
"""

import numpy as np

from wardlight.llm.arrays import segment_ids, ranges, run_bounds

# Two ranks and a position must fit in one signed 64-bit sort key.
MAX_BLOCK_BYTES = (1 << 21) - 2


def _encode_symbols(data: np.ndarray) -> np.ndarray:
    """Encode values as consecutive integers starting at 1, and append a 0 sentinel."""
    if data.itemsize > 1:
        codes = np.unique(data, return_inverse=True)[1] + 1
    else:
        codes = (
            np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16).take(data)
        )
    return np.append(codes, np.uint16(0)).astype(
        np.min_scalar_type(codes.max(initial=0))
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    num_symbols = len(symbols)
    position_bits = num_symbols.bit_length()
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = (63 - position_bits) // symbol_bits
    keys = np.zeros(num_symbols, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: max(0, num_symbols - offset)] |= symbols[offset:]

    sorted_suffixes = np.empty(num_symbols, np.int32)
    ranks = np.empty(num_symbols, np.int32)
    rows = suffixes = np.arange(num_symbols)
    while len(rows):
        keys <<= position_bits
        keys |= suffixes
        keys.sort()
        suffixes = keys & ((1 << position_bits) - 1)
        keys >>= position_bits
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = group_starts = np.maximum.accumulate(rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows = rows.take(tied)
        suffixes = suffixes.take(tied)
        keys = group_starts.take(tied) << position_bits | ranks.take(
            suffixes + prefix_length
        )
        prefix_length *= 2
    sorted_suffixes[ranks] = np.arange(num_symbols, dtype=np.int32)
    return sorted_suffixes


class _BurrowsWheelerIndex:
    """A run-length Burrows-Wheeler index for backward search over suffix array intervals.

    Repetitive text produces long runs of one symbol. Rows in a run share an LF-mapping offset, so the
    index processes runs rather than individual rows.
    """

    def __init__(self, bwt: np.ndarray):
        bounds = run_bounds(bwt)
        self._starts, self._ends = bounds[:-1], bounds[1:]
        symbols = bwt.take(self._starts)
        run_lengths = np.diff(bounds)
        self._run_of = segment_ids(run_lengths)

        num_runs = len(symbols)
        by_symbol = np.argsort(symbols, kind="stable")
        self._moves = np.empty(num_runs, np.int32)
        self._moves[by_symbol] = run_lengths.take(by_symbol).cumsum() - self._ends.take(
            by_symbol
        )

        same_symbol = np.diff(symbols.take(by_symbol)) == 0
        self._previous_alike = np.full(num_runs, -1, np.int32)
        self._next_alike = np.full(num_runs, num_runs, np.int32)
        self._previous_alike[by_symbol[1:]] = np.where(same_symbol, by_symbol[:-1], -1)
        self._next_alike[by_symbol[:-1]] = np.where(
            same_symbol, by_symbol[1:], num_runs
        )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals of all one-symbol left extensions of the given disjoint intervals."""
        runs = self._run_of.take(starts)
        lf_offsets = self._moves.take(runs)
        is_multi_run = self._ends.take(runs) < ends
        mapped_bounds = starts + lf_offsets, ends + lf_offsets
        if not is_multi_run.any():
            return mapped_bounds
        split_bounds = self._divide(starts[is_multi_run], ends[is_multi_run])
        is_single_run = ~is_multi_run
        return tuple(
            np.concatenate([mapped[is_single_run], split])
            for mapped, split in zip(mapped_bounds, split_bounds)
        )

    def _divide(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend intervals that span multiple runs, using each symbol's first and last run in the interval."""
        low = self._run_of.take(starts)
        high = self._run_of.take(ends - 1)
        run_counts = high - low + 1
        runs = ranges(low, run_counts)
        interval_ids = segment_ids(run_counts)
        first_indices = (
            self._previous_alike.take(runs) < low.take(interval_ids)
        ).nonzero()[0]
        last_indices = (
            self._next_alike.take(runs) > high.take(interval_ids)
        ).nonzero()[0]
        first_runs = runs.take(first_indices)
        last_runs = runs.take(last_indices)
        starts = np.maximum(
            self._starts.take(first_runs), starts.take(interval_ids.take(first_indices))
        ) + self._moves.take(first_runs)
        ends = np.minimum(
            self._ends.take(last_runs), ends.take(interval_ids.take(last_indices))
        ) + self._moves.take(last_runs)
        return np.sort(starts), np.sort(ends)


def lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) of each suffix array row and the previous row, capped at `max_length`.

    Iteration n processes the intervals of substrings of length n + 1. If an interval ends at a boundary that no
    shorter substring's interval ended at, the LCP at that boundary is exactly n. Only those intervals are extended.
    """
    bwt_index = _BurrowsWheelerIndex(bwt)
    lcp = np.full(len(bwt) + 1, max_length, np.int32)
    lcp[0] = lcp[-1] = 0
    starts = np.array([0], np.int32)
    ends = np.array([len(bwt)], np.int32)
    for length in range(max_length):
        starts, ends = bwt_index.extend(starts, ends)
        unvisited = (lcp.take(ends) == max_length).nonzero()[0]
        if not len(unvisited):
            break
        starts = starts.take(unvisited)
        ends = ends.take(unvisited)
        lcp[ends] = length
    return lcp[:-1]


def mark_repeat_starts(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Flag positions whose next `length` symbols occur at least twice, counting each position `weights` times.

    Zero-weight positions, such as those whose substring would cross a document boundary, never match.
    """
    symbols = _encode_symbols(data)
    sorted_suffixes = suffix_array(symbols)
    group_ids = np.empty(len(sorted_suffixes), np.int32)
    group_ids[sorted_suffixes] = np.cumsum(
        lcp_array(symbols.take(sorted_suffixes - 1), length) < length, dtype=np.int32
    )
    valid_positions = np.flatnonzero(weights)
    valid_group_ids = group_ids.take(valid_positions)
    is_repeat = np.zeros(len(data), bool)
    is_repeat[valid_positions] = (
        np.bincount(valid_group_ids, weights.take(valid_positions)).take(
            valid_group_ids
        )
        > 1
    )
    return is_repeat
