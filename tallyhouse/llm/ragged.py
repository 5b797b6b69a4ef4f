"""Ragged arrays: variable-length lists stored in one flat array for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Ragged array where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Split ``values`` into lists of the given lengths."""
        return cls(
            values, np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
        )

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]]) -> Ragged:
        """Build a ragged array from Python lists of 32-bit integers."""
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls.of(
            np.fromiter(chain.from_iterable(lists), np.int32, lengths.sum()), lengths
        )

    @classmethod
    def grouped(
        cls, values: np.ndarray, list_indices: np.ndarray, n_lists: int
    ) -> Ragged:
        """Group ``values`` by ``list_indices``, preserving their order within each list."""
        order = np.argsort(list_indices, kind="stable")
        return cls.of(values[order], np.bincount(list_indices, minlength=n_lists))

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Build the list ``range(start, start + length)`` for each start and length."""
        offsets = np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
        values = np.repeat(starts - offsets[:-1], lengths)
        values += np.arange(len(values))
        return cls(values, offsets)

    @classmethod
    def concat(cls, arrays: Sequence[Ragged]) -> Ragged:
        """Concatenate ragged arrays along the outer axis."""
        values = np.concatenate([array.values for array in arrays])
        return cls.of(values, np.concatenate([array.lengths for array in arrays]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The zero-based position of each value within its list."""
        return np.arange(len(self.values)) - self.offsets[self.owners]

    def take(self, indices: np.ndarray) -> Ragged:
        """Select the lists at the given indices."""
        value_indices = Ragged.ranges(
            self.offsets.take(indices), self.lengths.take(indices)
        )
        return Ragged(self.values.take(value_indices.values), value_indices.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of lists."""
        return Ragged.of(self.values[mask], self.sums(mask))

    def joined(self, list_offsets: np.ndarray) -> Ragged:
        """Merge the lists between each pair of consecutive ``list_offsets`` into one list."""
        return Ragged(self.values, self.offsets[list_offsets])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-value ``weights`` within each list."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        nonempty = self.lengths > 0
        totals[nonempty] = np.add.reduceat(
            weights, self.offsets[:-1][nonempty], dtype=totals.dtype
        )
        return totals

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array with the raw bytes of one list per row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that split equal-length columns into runs of identical rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def tail_mask(lists: Ragged, n: int) -> np.ndarray:
    """Return a boolean mask selecting the last ``n`` values of each list."""
    tail_lengths = np.minimum(lists.lengths, n)
    mask = np.zeros(len(lists.values), bool)
    mask[Ragged.ranges(lists.offsets[1:] - tail_lengths, tail_lengths).values] = True
    return mask


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum in O(log ``window_size``) passes."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )
