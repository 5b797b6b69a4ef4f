"""Align two tokenizations of a text using exponential search along diagonals.

While tokens match one to one, token ``i`` on one side ends at the same offset as token
``i + shift`` on the other. Probes of doubling width skip over these runs. After a mismatch, the
next shared token boundary closes the misaligned group and determines the new shift. Each step is
vectorized across many *segments*, spans of text whose start and end are boundaries on both sides.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np

from tallyhouse.llm.ragged import Ragged


def group_offsets(ends_a: Ragged, ends_b: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each side, the offsets that split its tokens into groups at shared boundaries.

    Both inputs contain the ascending end byte offsets of their tokens, one list per segment.
    """
    a, b = ends_a.values, ends_b.values
    is_start_a = np.ones(len(a) + 1, bool)
    is_start_b = np.ones(len(b) + 1, bool)

    def is_off_diagonal(
        shift: np.ndarray, segments: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        return a.take(tokens) != b.take(tokens + shift.take(segments), mode="clip")

    def is_shared_boundary(_: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        ends = a.take(tokens)
        return b.take(np.searchsorted(b, ends)) == ends

    pos = ends_a.offsets[:-1]
    limit = ends_a.offsets[1:]
    shift = ends_b.offsets[:-1] - pos
    while len(pos):
        first = _find_first_match(partial(is_off_diagonal, shift), pos, limit)
        active = np.flatnonzero(first < limit)
        first, limit, shift = first[active], limit[active], shift[active]
        last = _find_first_match(is_shared_boundary, first, limit)
        last_b = np.searchsorted(b, a.take(last))
        is_start_a[Ragged.ranges(first + 1, last - first).values] = False
        is_start_b[Ragged.ranges(first + shift + 1, last_b - first - shift).values] = (
            False
        )
        pos, shift = last + 1, last_b - last
    return np.flatnonzero(is_start_a), np.flatnonzero(is_start_b)


def _find_first_match(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return each segment's first matching token index from its start, or its limit if none."""
    result = limits.copy()
    segments = np.flatnonzero(starts < limits)
    width = 2
    pos, limit = starts[segments], limits[segments]
    while len(segments):
        tokens = np.minimum(pos + np.arange(width)[:, None], limit - 1)
        result[segments] = first = np.where(
            predicate(segments, tokens), tokens, limit
        ).min(axis=0)
        active = np.flatnonzero((first == limit) & (pos + width < limit))
        segments = segments[active]
        pos = pos[active] + width
        limit = limit[active]
        width = 2 * width
    return result
