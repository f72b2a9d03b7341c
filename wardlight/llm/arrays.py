"""NumPy and Arrow steps that the operators share inside tasks."""

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of these sizes starts when they are laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges `start, ..., start + size - 1`, laid end to end."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each item of ranges with these sizes, the number of its range."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the end of the last."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def batch_slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most `budget`. An item that is heavier gets a slice of its own."""
    bounds, start = offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, end)
        start = end


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by `key`, cut anew so that no key's rows are divided."""
    unfinished = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        last_group = run_bounds(rows[key].to_numpy())[-2]
        if last_group:
            yield rows[:last_group]
        unfinished = [rows[last_group:]]
    yield from unfinished


def build_struct_lists(
    owner: np.ndarray, count: int, **fields: np.ndarray
) -> pa.ListArray:
    """For each of `count` rows, a list of structs made of the `fields` that it owns. `owner` must ascend."""
    items = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32()), items
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Given each node's root, the roots once `left` is linked to `right`. A root is its tree's lowest node."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := roots[roots], roots):
            roots = above
    return roots


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, in which every bit depends on all others."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class SubstringHashes:
    """Polynomial hashes of any stretches of one array, in constant time each."""

    def __init__(self, symbols: np.ndarray):
        count = 1 << max(20, len(symbols).bit_length())
        self._inverses = _powers(pow(_GOLDEN, -1, 1 << 64), count)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers(_GOLDEN, count)[: len(symbols)], out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """The hashes from `starts` up to `ends`. Equal stretches hash alike wherever they lie."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
