"""Vectorized lookups in sorted arrays of 64-bit hashes."""

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand and concatenate integer ranges, returning each element's range index and value."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return range_indices, (starts - (np.cumsum(lengths) - lengths))[
        range_indices
    ] + np.arange(len(range_indices))


def find_matching_indices(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``queries`` and ``sorted_values`` of all pairs of equal values."""
    starts = np.searchsorted(sorted_values, queries, "left")
    return ranges(starts, np.searchsorted(sorted_values, queries, "right") - starts)


class SortedHashIndex:
    """Index of values by uniformly distributed hashes. A hash prefix table lets most misses skip the binary search."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.values = values[order]
        prefix_bits = min(len(hashes).bit_length() + 4, 24)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[self.hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``queries`` and the stored value for every match."""
        candidate_indices = np.flatnonzero(
            self._occupied[(queries >> self._shift).view(np.int64)]
        )
        match_indices, value_indices = find_matching_indices(
            self.hashes, queries[candidate_indices]
        )
        return candidate_indices[match_indices], self.values[value_indices]

    def get(self, queries: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash in ``queries``, or ``default`` if it is not found."""
        query_indices, values = self.find(queries)
        result = np.full(len(queries), default)
        result[query_indices] = values
        return result
