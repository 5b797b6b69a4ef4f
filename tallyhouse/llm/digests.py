"""Similarity digests built from statistically improbable features (Roussev, 2010).

Each byte window is ranked by how rare its entropy is in the corpus. The rarest window in each run
of adjacent windows wins, and a window with enough wins is selected as a *feature*. Selection
depends only on nearby bytes, so a passage has the same features regardless of its position. The
margins of a text are covered by too few runs, so a few short slices of them are always features.

Features are inserted in text order into a chain of small Bloom filters. The similarity of two texts
is based on how many more bits their filters share than would be expected by chance.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.ragged import (
    Ragged,
    tail_mask,
    run_offsets,
    sliding_minima,
    utf8_bytes,
)
from tallyhouse.llm.tasks import Columns, map_batches, split_text_batches, with_measures
from tallyhouse.llm.words import byte_hashes, mix64

FEATURE_BYTES = 32
# A feature must be the rarest window in at least MIN_WINS runs of CONTEST_WINDOWS windows.
MIN_WINS, CONTEST_WINDOWS = 8, 32
# Size of the margin slices and their offsets from either end of the text.
MARGIN_BYTES, MARGIN_OFFSETS = 8, (0, 8, 16)
# Entropy is quantized to integers from 0 (one repeated byte) to this value (all bytes distinct).
MAX_ENTROPY = 1000
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# An overlap is significant if it exceeds that of unrelated filters by this many standard deviations.
_SIGNIFICANCE_THRESHOLD = 4
_POSITION_BITS = 17
_WINDOWS_PER_STEP = 1 << _POSITION_BITS - 1
_FILTER_PAIRS_PER_STEP = 1 << 14


@dataclass(frozen=True)
class EntropyHistogram:
    """The number of ``windows`` in a corpus with each entropy value.

    Fingerprints are comparable only if built from the same histogram, so store it alongside them.
    """

    windows: Sequence[int]

    @cached_property
    def ranks(self) -> np.ndarray:
        """The rank of each entropy value, rarest first, with ties going to the higher entropy."""
        order = np.lexsort([-np.arange(MAX_ENTROPY + 1), self.windows])
        return np.argsort(order).astype(np.uint32)


def build_entropy_histogram(docs: DataFrame) -> EntropyHistogram:
    """Count windows by entropy across all texts. Duplicate rows are counted each time."""

    def count_entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(MAX_ENTROPY + 1, np.int64)
        for batch in split_text_batches(batches):
            for _, entropies, in_bounds in _iter_entropy_chunks(
                utf8_bytes(batch["text"]), windows=1
            ):
                totals += np.bincount(entropies[in_bounds], minlength=len(totals))
        yield {"entropy": np.flatnonzero(totals), "windows": totals[totals > 0]}

    partial_counts = map_batches(
        docs.select("text"), count_entropies, "entropy long, windows long"
    )
    counts = dict(partial_counts.groupBy("entropy").agg(F.sum("windows")).collect())
    return EntropyHistogram(
        [counts.get(entropy, 0) for entropy in range(MAX_ENTROPY + 1)]
    )


def with_fingerprints(
    docs: DataFrame, histogram: EntropyHistogram, **versions: str
) -> DataFrame:
    """Add a base64 ``fingerprint`` of each full text, about 1/12 of its length for long texts.

    Each entry in ``versions`` names another text column to compare. ``draft="old_text"`` adds that
    column's ``draft_fingerprint`` and its ``likeness`` to the row's ``text`` as ``near_draft``.

    Identical texts have identical fingerprints, and null text is treated as empty. Ties between
    equally rare windows go to the first. If a text is too short or repetitive for any window to be
    selected, the whole text is added as a feature, so even an empty text matches its duplicates.
    """

    def fingerprint_batch(*columns: pa.Array) -> Iterator[Columns]:
        texts = pa.concat_arrays(
            [column.fill_null("") for column in columns]
        ).dictionary_encode()
        chains = _build_filter_chains(features(utf8_bytes(texts.dictionary), histogram))
        encoded = pa.array(map(b64encode, chains), pa.string())
        text_indices, *version_indices = texts.indices.to_numpy().reshape(
            len(columns), -1
        )
        result = {"fingerprint": encoded.take(text_indices)}
        for name, indices in zip(versions, version_indices, strict=True):
            pairs = zip(text_indices, indices, strict=True)
            result[f"{name}_fingerprint"] = encoded.take(indices)
            result[f"near_{name}"] = [
                _compute_similarity(chains[i], chains[j]) for i, j in pairs
            ]
        yield result

    version_fields = (
        f"{name}_fingerprint string, near_{name} double" for name in versions
    )
    schema = ", ".join(["fingerprint string", *version_fields])
    return with_measures(docs, ["text", *versions.values()], fingerprint_batch, schema)


def with_similarity(df: DataFrame, left: str, right: str) -> DataFrame:
    """Add the similarity of two fingerprint columns as ``likeness``, or null if either is null."""

    def compare_batch(
        left_values: pa.Array, right_values: pa.Array
    ) -> Iterator[Columns]:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist(), strict=True)
        yield {
            "likeness": [None if None in pair else likeness(*pair) for pair in pairs]
        }

    return with_measures(df, [left, right], compare_batch, "likeness double")


def likeness(left: str, right: str) -> float:
    """Estimate the fraction of features two fingerprints share: 1 if identical, 0 if unrelated.

    Filters are compared pairwise, so runtime grows with the product of the two lengths.
    """
    decoded = (
        np.frombuffer(b64decode(fingerprint), np.uint64)
        for fingerprint in (left, right)
    )
    return _compute_similarity(
        *(words.reshape(-1, FILTER_BITS // 64) for words in decoded)
    )


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Compute each sliding window's entropy incrementally as bytes enter and leave the window."""
    if len(data) < FEATURE_BYTES:
        return np.zeros(0, np.int16)
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, FEATURE_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += is_equal
        equal_after[:-distance] += is_equal
    # Integers keep the running sum exact, so a window's entropy does not depend on earlier bytes.
    counts = np.arange(FEATURE_BYTES + 1)
    n_log_n = counts * np.log2(np.maximum(counts, 1))
    increments = np.diff(np.rint(n_log_n * MAX_ENTROPY / n_log_n[-1])).astype(np.int16)
    deltas = increments.take(equal_before)
    deltas[FEATURE_BYTES:] -= increments.take(equal_after[:-FEATURE_BYTES])
    return MAX_ENTROPY - np.cumsum(deltas, dtype=np.int16)[FEATURE_BYTES - 1 :]


def feature_starts(texts: Ragged, histogram: EntropyHistogram) -> np.ndarray:
    """Return the starting byte offsets of the features in a batch of texts, in ascending order."""
    winners = [np.zeros(0, np.int64)]
    win_counts = [np.zeros(0, np.int64)]
    for chunk_start, entropies, in_bounds in _iter_entropy_chunks(
        texts, CONTEST_WINDOWS
    ):
        ranks = histogram.ranks.take(entropies)
        positions = np.arange(len(entropies), dtype=np.uint32)
        rarest = sliding_minima(ranks << _POSITION_BITS | positions, CONTEST_WINDOWS)[
            in_bounds
        ]
        runs = Ragged(rarest, run_offsets(rarest))
        # Keep the first and last winners, which may have more wins in the adjacent chunks.
        is_candidate = runs.lengths >= MIN_WINS
        is_candidate[:1] = is_candidate[-1:] = True
        winners.append(
            rarest[runs.offsets[:-1][is_candidate]] % np.int64(1 << _POSITION_BITS)
            + chunk_start
        )
        win_counts.append(runs.lengths[is_candidate])
    starts = np.concatenate(winners)
    runs = Ragged(starts, run_offsets(starts))
    return starts[runs.offsets[:-1][runs.sums(np.concatenate(win_counts)) >= MIN_WINS]]


def features(texts: Ragged, histogram: EntropyHistogram) -> Ragged:
    """Return the hashes of each text's distinct features, in order of first occurrence."""
    rare_starts = feature_starts(texts, histogram)
    margin_starts = _margin_starts(texts)
    slice_specs = (rare_starts, FEATURE_BYTES), (margin_starts, MARGIN_BYTES)
    hashes = np.concatenate([byte_hashes(texts.values, *spec) for spec in slice_specs])
    order = np.argsort(starts := np.append(rare_starts, margin_starts), kind="stable")
    hashes = hashes[order]
    text_indices = np.searchsorted(texts.offsets, starts[order], "right") - 1
    first_indices = np.sort(
        np.unique(hashes + mix64(text_indices.view(np.uint64)), return_index=True)[1]
    )
    fallback_indices = np.flatnonzero(
        np.diff(np.searchsorted(rare_starts, texts.offsets)) == 0
    )
    full_texts = (
        texts.values[texts.offsets[i] : texts.offsets[i + 1]] for i in fallback_indices
    )
    hashes = np.append(
        hashes[first_indices],
        np.fromiter(map(xxh3_64_intdigest, full_texts), np.uint64),
    )
    return Ragged.grouped(
        hashes, np.append(text_indices[first_indices], fallback_indices), len(texts)
    )


def _margin_starts(texts: Ragged) -> np.ndarray:
    offsets = np.array(MARGIN_OFFSETS)[:, None]
    in_bounds = offsets + MARGIN_BYTES <= texts.lengths
    heads = texts.offsets[:-1] + offsets
    tails = texts.offsets[1:] - offsets - MARGIN_BYTES
    return np.append(heads[in_bounds], tails[in_bounds])


def _iter_entropy_chunks(
    texts: Ragged, windows: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each chunk's offset, entropies and a mask of the runs of ``windows`` within one text."""
    lookahead = FEATURE_BYTES + windows - 2
    in_bounds = ~tail_mask(texts, lookahead)
    for start in range(0, len(in_bounds) - lookahead, _WINDOWS_PER_STEP):
        end = min(start + _WINDOWS_PER_STEP, len(in_bounds) - lookahead)
        yield start, window_entropies(texts.values[start : end + lookahead]), in_bounds[
            start:end
        ]


def _build_filter_chains(hashes: Ragged) -> list[np.ndarray]:
    """Build a Bloom filter chain for each feature list, with one row of 64-bit words per filter."""
    lengths = -(-hashes.lengths // FEATURES_PER_FILTER)
    offsets = np.cumulative_sum(lengths, include_initial=True)
    filters = np.zeros((offsets[-1], FILTER_BITS // 64), np.uint64)
    rows = offsets[hashes.owners] + hashes.places // FEATURES_PER_FILTER
    width = FILTER_BITS.bit_length() - 1
    for part in range(1, BITS_PER_FEATURE + 1):
        bit_indices = (hashes.values >> 64 - part * width) % FILTER_BITS
        word_indices = rows * filters.shape[1] + (bit_indices // 64).view(np.int64)
        np.bitwise_or.at(filters.ravel(), word_indices, 1 << bit_indices % 64)
    return list(Ragged(filters, offsets))


def _compute_similarity(left: np.ndarray, right: np.ndarray) -> float:
    if np.array_equal(left, right):
        return 1.0
    sides = [
        (chain, np.bitwise_count(chain).sum(axis=1, dtype=float))
        for chain in (left, right)
    ]
    shared_bits = _estimate_shared_bits(*sides[0], *sides[1]) + _estimate_shared_bits(
        *sides[1], *sides[0]
    )
    return min(shared_bits / (sides[0][1].sum() + sides[1][1].sum()), 1.0)


def _estimate_shared_bits(
    left: np.ndarray,
    left_popcounts: np.ndarray,
    right: np.ndarray,
    right_popcounts: np.ndarray,
) -> float:
    """Estimate how many set bits in the ``left`` chain come from features shared with ``right``."""
    shared_bits = 0.0
    fill_ratio = right_popcounts / FILTER_BITS
    step = _FILTER_PAIRS_PER_STEP // len(right) + 1
    for start in range(0, len(left), step):
        max_overlap = left_popcounts[start : start + step, None]
        expected = max_overlap * fill_ratio
        excess = (
            np.bitwise_count(left[start : start + step, None] & right).sum(axis=2)
            - expected
        )
        threshold = _SIGNIFICANCE_THRESHOLD * np.sqrt(
            expected * (1 - fill_ratio) * (1 - max_overlap / FILTER_BITS)
        )
        overlap_ratios = (
            excess
            * (excess > np.maximum(threshold, BITS_PER_FEATURE - 2))
            / (max_overlap - expected)
        )
        # An insertion spreads one filter's features across two adjacent filters of the other chain.
        overlap_ratios[:, 1:] = overlap_ratios[:, 1:] + overlap_ratios[:, :-1]
        shared_bits += float(
            np.minimum(overlap_ratios.max(axis=1), 1) @ max_overlap[:, 0]
        )
    return shared_bits
