"""Suffix sorting that uses hashes instead of character-by-character comparisons.

Polynomial prefix hashes test two substrings for equality in constant time. A binary search then
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order, so
a comparison takes logarithmic time. The merge sort vectorizes the comparisons at each level. Hashes
can collide, so the result is verified byte by byte, and the sort is retried with another base if
the order is wrong.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.ragged import Ragged

# Odd 64-bit bases with well-distributed bits, tried in order.
HASH_BASES = (
    0x9E3779B97F4A7C15,
    0xBF58476D1CE4E5BB,
    0x94D049BB133111EB,
    0xD6E8FEB86659FD93,
)


class HashedText:
    """A byte array with precomputed polynomial prefix hashes, modulo 2**64."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        self._data = data
        self._powers = np.cumprod(np.broadcast_to(np.uint64(base), len(data)))
        self._prefixes = np.cumulative_sum(self._powers * data, include_initial=True)

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the LCP length, capped at ``depth``, of the suffixes at each pair of positions."""
        lcp_lengths = np.full(len(left), depth)
        mismatches = np.flatnonzero(~self._equality_test(left, right)(depth))
        prefixes_match = self._equality_test(left[mismatches], right[mismatches])
        matched_lengths = np.zeros(len(mismatches), np.int64)
        remaining = depth
        while remaining > 1:
            step = remaining // 2
            matched_lengths += step * prefixes_match(matched_lengths + step)
            remaining -= step
        lcp_lengths[mismatches] = matched_lengths
        return lcp_lengths

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether the ``depth`` bytes at ``left`` sort at or before those at ``right``."""
        compare_offsets = np.minimum(
            self.common_extension(left, right, depth), depth - 1
        )
        return self._data.take(left + compare_offsets) <= self._data.take(
            right + compare_offsets
        )

    def mergesort(self, buckets: Ragged, depth: int) -> np.ndarray:
        """Return indices into ``buckets.values`` that stably sort the suffixes in each bucket."""
        starts = buckets.values
        order = np.arange(len(buckets.values))
        slots, positions, sizes = (
            order.copy(),
            buckets.places,
            buckets.lengths[buckets.owners],
        )
        for level in range(int(sizes.max(initial=1) - 1).bit_length()):
            width = 1 << level
            slots, positions, sizes = (
                array[sizes > width] for array in (slots, positions, sizes)
            )
            # Binary search the left run for the insertion point of each suffix in the right run,
            # then fill the remaining slots with the left run's suffixes in their existing order.
            is_right = positions & width > 0
            right_indices = order[slots[is_right]]
            run_start = slots[is_right] - positions[is_right] % width
            insertion_points = run_start - width
            right_starts = starts[right_indices]
            for step in [*(width >> shift for shift in range(1, level + 1)), 1]:
                insertion_points += step * self.in_order(
                    starts[order[insertion_points + step - 1]], right_starts, depth
                )
            targets = np.flatnonzero(is_right) - (run_start - insertion_points)
            order[np.delete(slots, targets)] = order[slots[~is_right]]
            order[slots[targets]] = right_indices
        return order

    def _equality_test(
        self, left: np.ndarray, right: np.ndarray
    ) -> Callable[..., np.ndarray]:
        """Return a predicate that tests the substrings of a given length for equality.

        Each hash is scaled by the other position's power so that the two are comparable.
        """
        left_scale = self._powers.take(right)
        right_scale = self._powers.take(left)

        def hash_difference(length: np.ndarray | int) -> np.ndarray:
            scaled_left = self._prefixes.take(left + length) * left_scale
            return scaled_left - self._prefixes.take(right + length) * right_scale

        initial_difference = hash_difference(0)
        return lambda length: hash_difference(length) == initial_difference


def sort_suffixes(
    data: np.ndarray, buckets: Ragged, depth: int, bases: Iterable[int] = HASH_BASES
) -> Ragged:
    """Sort the suffix positions in each bucket by their first ``depth`` bytes.

    Returns indices into ``buckets.values``, with one list for each run of equal prefixes. The sort
    is stable, so positions within a run keep their input order.
    """
    if not len(buckets.values):
        return Ragged.from_lists([])
    windows = sliding_window_view(data, depth)
    is_same_bucket = buckets.places[1:] > 0
    for base in bases:
        order = HashedText(data, base).mergesort(buckets, depth)
        prefixes = windows[buckets.values[order]].view(f"S{depth}").ravel()
        if not (is_same_bucket & (prefixes[:-1] > prefixes[1:])).any():
            is_run_start = ~is_same_bucket | (prefixes[:-1] != prefixes[1:])
            return Ragged(
                order, np.flatnonzero(np.concatenate([[True], is_run_start, [True]]))
            )
    raise RuntimeError("suffix hashes collided under every base")
