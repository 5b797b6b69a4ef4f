"""Word-level operations on text batches. Results are computed once per distinct word and looked up."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.ragged import Ragged, run_offsets

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Uncached words are tokenized in chunks of this size to bound the tokenizer's memory usage.
_WORDS_PER_STEP = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers, making their sort order pseudorandom."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= GOLDEN_RATIO_64
    return mixed


def byte_hashes(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes (at least eight) at each offset in ``starts``."""
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    hashes = np.uint64(0)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = mix64(words[offset:][starts] + hashes)
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace. ``numbers`` holds each text's indices into ``vocabulary``."""

    vocabulary: pa.Array
    numbers: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into dictionary-encoded words. Texts must not be null."""
        words = pc.ascii_split_whitespace(texts)
        return cls(*_dictionary_encode(words, lambda word: pc.not_equal(word, "")))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return self.numbers.lengths

    def total(self, word_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over each text's words."""
        return self.numbers.sums(np.asarray(word_values).take(self.numbers.values))

    def shingles(self, size: int) -> Ragged:
        """Return a 64-bit hash of the ``size``-word shingle at each word, truncated at the text's end."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        # Zero-pad between texts so that shingles do not cross text boundaries.
        positions = np.arange(len(self.numbers.values)) + self.numbers.owners * size
        padded = np.zeros(len(positions) + len(self.numbers) * size, np.uint64)
        padded[positions] = hashes.take(self.numbers.values)
        combined = padded
        for shift in range(1, size):
            combined = mix64(combined[:-1]) + padded[shift:]
        return Ragged(combined.take(positions), self.numbers.offsets)

    def count_in_repeats(self, size: int) -> np.ndarray:
        """Count the words in each text covered by a ``size``-word n-gram that repeats in that text."""
        text_indices = self.numbers.owners
        starts = np.flatnonzero(self.numbers.places + size <= self.counts[text_indices])
        keys = (mix64(self.shingles(size).values) + text_indices.view(np.uint64))[
            starts
        ]
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        duplicate_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
        is_covered = np.zeros(len(text_indices), bool)
        is_covered[duplicate_starts[:, None] + np.arange(size)] = True
        return self.numbers.sums(is_covered)


def dictionary_encode_lines(texts: pa.Array) -> Ragged:
    """Dictionary-encode each text's non-blank lines, so that identical lines share an index."""
    lines = pc.split_pattern(texts, "\n")
    return _dictionary_encode(
        lines, lambda line: pc.not_equal(pc.ascii_ltrim_whitespace(line), "")
    )[1]


def value_counts_per_list(lists: Ragged) -> Ragged:
    """Count the occurrences of each distinct value in each list. Values must fit in 31 bits."""
    keys = np.sort(lists.owners << 32 | lists.values)
    runs = run_offsets(keys)
    return Ragged(np.diff(runs), np.searchsorted(runs, lists.offsets))


def _dictionary_encode(
    lists: pa.ListArray, predicate: Callable[[pa.Array], pa.Array]
) -> tuple[pa.Array, Ragged]:
    encoded = lists.flatten().dictionary_encode()
    indices = Ragged(
        encoded.indices.to_numpy(), lists.offsets.to_numpy().astype(np.int64)
    )
    mask = np.asarray(predicate(encoded.dictionary))
    return encoded.dictionary, (
        indices if mask.all() else indices.where(mask[indices.values])
    )


class WordCache:
    """Tokenizes texts word by word, caching each word's token ids up to a memory limit."""

    def __init__(
        self, encode: Callable[[list[str]], Ragged], max_bytes: int = 64 << 20
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = Ragged.from_lists([])

    def encode_texts(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return self.encode(TokenizedTexts.of(texts))

    def encode(self, words: TokenizedTexts) -> Ragged:
        """Return the token ids of texts that are already split into words."""
        batch_vocab = words.vocabulary.cast(pa.large_string())
        # Cached words that are absent from this batch map to an extra slot, which is then dropped.
        cache_indices = np.full(len(batch_vocab) + 1, -1)
        batch_indices = pc.index_in(self._words, value_set=batch_vocab).fill_null(
            len(batch_vocab)
        )
        cache_indices[batch_indices.to_numpy()] = np.arange(len(self._words))
        cache_indices = cache_indices[:-1]

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = batch_vocab.take(cache_misses)
        chunk_starts = range(0, len(new_words), _WORDS_PER_STEP)
        chunks = (
            np.asarray(new_words.slice(start, _WORDS_PER_STEP)).tolist()
            for start in chunk_starts
        )
        self._ids = Ragged.concat([self._ids, *map(self._encode, chunks)])
        self._words = pa.concat_arrays([self._words, new_words])

        vocab_token_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.values.nbytes > self._max_bytes:
            self._words, self._ids = batch_vocab, vocab_token_ids
        return vocab_token_ids.take(words.numbers.values).joined(words.numbers.offsets)
