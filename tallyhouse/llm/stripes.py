"""Count phrases with the stripes pattern (Lin and Dyer, 2010): one next-word count map per prefix.

Each batch of texts emits one map per prefix, and the maps for a prefix are summed element-wise. The
merged stripe gives both the phrases that extend the prefix and the count of its most frequent
extension. The count of the prefix itself is stored in the stripe of its parent prefix.

Prefixes grow one word at a time from the empty prefix, and each pass is pruned using the frequent
phrases from the previous one. Rare prefixes get no stripe, and the stripes of hot prefixes are
sharded by next word. Most stripes are tiny, so they are packed into blocks for the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat_ws,
    explode,
    lit,
    nullif,
    octet_length,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.ragged import Ragged, run_offsets, utf8_bytes
from tallyhouse.llm.records import Buckets, Records
from tallyhouse.llm.tasks import Columns, map_batches, split_text_batches
from tallyhouse.llm.words import TokenizedTexts, mix64

# Phrases never span these characters.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_WORD_COUNTS_TYPE = pa.map_(pa.string(), pa.int64())
# The slot column holds the stripe's bucket ID, which compresses much better than its hash.
_PARTIAL_STRIPES_SCHEMA = pa.schema(
    {"slot": "int64", "lang": "utf8", "prefix": "utf8", "next_words": _WORD_COUNTS_TYPE}
)
_MERGED_STRIPES_SCHEMA = (
    "lang string, prefix string, total long, next_words map<string, long>"
)
_MAX_SHARDED_PREFIXES = 1 << 18
_PHRASES_PER_FILTER_CELL = 4
_TO_LINE_BREAKS = bytes.maketrans(SEGMENT_DELIMITERS, b"\n" * len(SEGMENT_DELIMITERS))


@dataclass(frozen=True)
class PrefixHints:
    """Pruning and skew hints for prefixes of length ``words``. They affect only performance.

    ``cells`` is a Bloom filter containing every frequent prefix. ``wide`` holds the hashes of hot
    prefixes in ascending order, ending with the maximum hash as a sentinel, and ``shards`` holds
    their shard counts.
    """

    words: int
    cells: np.ndarray
    wide: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(
        cls,
        frequent_df: DataFrame,
        prefix_length: int,
        shard_size: int,
        filter_bytes: int,
    ) -> PrefixHints:
        """Build size-bounded hints from rows of ``phrase``, ``lang`` and count ``a``."""
        count, total = frequent_df.agg(F.count("*"), F.sum("a")).first()
        num_cells = max(min(count // _PHRASES_PER_FILTER_CELL, filter_bytes // 8), 1)
        is_hot = col("a") > max(shard_size, (total or 0) // _MAX_SHARDED_PREFIXES)

        def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                shingles = TokenizedTexts.of(batch["phrase"]).shingles(prefix_length)
                hashes = mix64(
                    shingles.values[shingles.offsets[:-1]]
                    + _hash_strings(batch["lang"])
                )
                columns = (
                    array.view(np.int64)
                    for array in (hashes, *_bloom_filter_bits(hashes, num_cells))
                )
                yield {
                    "a": batch["a"],
                    **dict(zip(("hash", "cell", "bits"), columns, strict=True)),
                }

        schema = "a long, hash long, cell long, bits long"
        cells = np.zeros(num_cells, np.int64)
        cell_masks = (
            map_batches(frequent_df, hash_phrases, schema)
            .groupBy("cell")
            .agg(bit_or("bits"))
            .toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        hot_prefixes = map_batches(
            frequent_df.where(is_hot), hash_phrases, schema
        ).toArrow()
        hot_hashes = np.append(hot_prefixes["hash"].to_numpy(), -1).view(np.uint64)
        shard_counts = np.append(-(-hot_prefixes["a"].to_numpy() // shard_size), 1)
        order = np.argsort(hot_hashes)
        return cls(
            prefix_length,
            cells.view(np.uint64),
            hot_hashes[order],
            shard_counts[order].view(np.uint64),
        )

    def may_be_frequent(self, hashes: np.ndarray) -> np.ndarray:
        """Test prefix hashes against the Bloom filter. Only false positives are possible."""
        cell_indices, masks = _bloom_filter_bits(hashes, len(self.cells))
        return self.cells.take(cell_indices.view(np.int64)) & masks == masks

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the number of shards for each prefix's stripe."""
        indices = np.searchsorted(self.wide, hashes)
        return np.where(self.wide.take(indices) == hashes, self.shards.take(indices), 1)


def plan_stripe_buckets(texts_df: DataFrame, bucket_bytes: int, fanout: int) -> Buckets:
    """Plan enough buckets that each holds the stripes for about ``bucket_bytes`` of input text."""
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    return Buckets(
        {"stripes": _PARTIAL_STRIPES_SCHEMA},
        total_bytes // bucket_bytes | 1,
        fanout,
        addressed=True,
    )


def build_merged_stripes(
    texts_df: DataFrame, hints: PrefixHints | None, min_count: int, buckets: Buckets
) -> DataFrame:
    """Build stripes per ``lang`` for the prefixes in ``hints``, or for the empty prefix if None.

    A sharded ``prefix`` has multiple rows. ``next_words`` holds the counts of words that follow the
    prefix at least ``min_count`` times. ``total`` sums the counts of all following words that the
    hints did not prune.
    """
    broadcast_hints = texts_df.sparkSession.sparkContext.broadcast(hints)

    def build_partial_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            segments = _TextSegments.of(batch["text"], batch["lang"], buckets.count)
            stripes = (
                segments.stripes(broadcast_hints.value)
                if broadcast_hints.value
                else segments.word_stripes()
            )
            yield buckets.pack(
                {"stripes": pa.record_batch(stripes, _PARTIAL_STRIPES_SCHEMA)}
            )

    def merge_partial(record_sets: Records, _: int) -> Records:
        return {
            "stripes": pa.record_batch(
                _merged(record_sets["stripes"]), _PARTIAL_STRIPES_SCHEMA
            )
        }

    def merge_final(bucket: Records) -> Columns:
        return _merged(bucket["stripes"], min_count)

    blocks_df = map_batches(
        texts_df.select("lang", "text"), build_partial_stripes, buckets.schema
    )
    return buckets.deliver(
        blocks_df, merge_final, _MERGED_STRIPES_SCHEMA, merge_partial
    )


def extract_frequent_phrases(stripes_df: DataFrame) -> DataFrame:
    """Explode merged stripes into one row per frequent ``phrase`` with ``lang`` and count ``a``."""
    entries_df = stripes_df.select(
        "lang", "prefix", explode("next_words").alias("word", "a")
    )
    phrase = concat_ws(" ", nullif("prefix", lit("")), "word")
    return entries_df.select("lang", phrase.alias("phrase"), "a")


@dataclass(frozen=True)
class _TextSegments:
    """A batch of text segments tokenized into ``words``, each with an index into ``languages``."""

    words: TokenizedTexts
    languages: pa.Array
    language_of: np.ndarray
    slots: np.uint64

    @classmethod
    def of(cls, texts: pa.Array, langs: pa.Array, num_buckets: int) -> _TextSegments:
        text_bytes = utf8_bytes(pc.ascii_lower(texts))
        encoded_langs = langs.dictionary_encode()
        data = np.frombuffer(
            text_bytes.values.tobytes().translate(_TO_LINE_BREAKS), np.uint8
        )
        is_boundary = np.append(data == ord("\n"), True)
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = TokenizedTexts.of(
            Ragged(data, boundaries).to_binary().view(pa.string())
        )
        words_per_text = words.numbers.joined(
            np.searchsorted(boundaries, text_bytes.offsets)
        ).lengths
        lang_ids = np.repeat(encoded_langs.indices.to_numpy(), words_per_text)
        return cls(words, encoded_langs.dictionary, lang_ids, np.uint64(num_buckets))

    def word_stripes(self) -> Columns:
        """Build the empty prefix's stripe (unigram counts), sharded across all buckets."""
        word_ids = self.words.numbers.values
        bucket_ids = _hash_strings(self.words.vocabulary) % self.slots
        return self._counted(
            0, np.arange(len(word_ids)), bucket_ids.take(word_ids), word_ids
        )

    def stripes(self, hints: PrefixHints) -> Columns:
        """Build stripes for the phrases that may be frequent.

        Uses Apriori pruning: a phrase can be frequent only if the subphrases formed by dropping
        its first word and by dropping its last word are both frequent.
        """
        word_ids = self.words.numbers
        prefix_length = hints.words
        lang_hashes = _hash_strings(self.languages).take(self.language_of)
        hashes = mix64(self.words.shingles(prefix_length).values + lang_hashes)
        remaining_words = word_ids.lengths[word_ids.owners] - word_ids.places
        is_frequent = hints.may_be_frequent(hashes)
        starts = np.flatnonzero(
            (remaining_words[:-1] > prefix_length) & is_frequent[:-1] & is_frequent[1:]
        )
        shard_ids = hashes[starts + 1] % hints.shards_of(hashes[starts])
        return self._counted(
            prefix_length,
            starts,
            hashes[starts] + shard_ids,
            word_ids.values[starts + prefix_length],
        )

    def _counted(
        self,
        prefix_length: int,
        starts: np.ndarray,
        stripe_keys: np.ndarray,
        next_words: np.ndarray,
    ) -> Columns:
        vocabulary = self.words.vocabulary
        prefix_word_ids = [
            self.words.numbers.values[starts + offset]
            for offset in range(prefix_length)
        ]
        group_ids, unique_indices = _factorize_rows(
            stripe_keys, self.language_of[starts], *prefix_word_ids
        )
        entries = np.sort(group_ids << 32 | next_words)
        run_bounds = run_offsets(entries)
        entries = entries[run_bounds[:-1]]
        prefix_words = [
            vocabulary.take(word_ids[unique_indices]) for word_ids in prefix_word_ids
        ]
        return {
            "slot": (stripe_keys[unique_indices] % self.slots).view(np.int64),
            "lang": self.languages.take(self.language_of[starts[unique_indices]]),
            "prefix": (
                pc.binary_join_element_wise(*prefix_words, " ")
                if prefix_length
                else [""] * len(unique_indices)
            ),
            "next_words": _to_map_array(
                entries, np.diff(run_bounds), vocabulary, len(unique_indices)
            ),
        }


def _merged(stripes: pa.RecordBatch, min_count: int | None = None) -> Columns:
    """Sum stripes by prefix, language and bucket, dropping words below ``min_count`` if given."""
    key_codes = (
        stripes[name].dictionary_encode().indices.to_numpy()
        for name in ("prefix", "lang")
    )
    group_ids, unique_indices = _factorize_rows(*key_codes, stripes["slot"].to_numpy())
    maps = stripes["next_words"]
    offsets = maps.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    words = maps.keys[entry_slice].dictionary_encode()
    counts = maps.items[entry_slice].to_numpy()
    entries = np.repeat(group_ids, np.diff(offsets)) << 32 | words.indices.to_numpy()
    order = np.argsort(entries)
    run_starts = run_offsets(entries[order])[:-1]
    entries = entries[order[run_starts]]
    counts = np.add.reduceat(counts[order], run_starts)
    selection = slice(None)
    if min_count is not None:
        is_word = np.asarray(pc.not_equal(words.dictionary, ""))
        selection = (counts >= min_count) & is_word[entries.astype(np.int32)]
    return {
        name: stripes[name].take(unique_indices) for name in ("slot", "lang", "prefix")
    } | {
        "total": np.add.reduceat(counts, run_offsets(entries >> 32)[:-1]),
        "next_words": _to_map_array(
            entries[selection], counts[selection], words.dictionary, len(unique_indices)
        ),
    }


def _factorize_rows(
    first_column: np.ndarray, *other_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical rows, returning each row's group ID and one row index per group.

    The first column should distinguish most groups on its own; the others must hold 32-bit values.
    """
    encoded = pa.array(first_column).dictionary_encode()
    group_ids = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    for column in other_columns:
        if (column[unique_indices][group_ids] != column).any():
            return _factorize_rows(group_ids << 32 | column, *other_columns)
    return group_ids, unique_indices


def _to_map_array(
    entries: np.ndarray, counts: np.ndarray, vocabulary: pa.Array, num_rows: int
) -> pa.MapArray:
    """Build one word-count map per row from sorted entries packed as ``row << 32 | word_id``."""
    offsets = np.cumulative_sum(
        np.bincount(entries >> 32, minlength=num_rows), include_initial=True
    )
    keys = vocabulary.take(entries.astype(np.int32))
    return pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), keys, counts)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.dictionary_encode()
    unique_values = np.asarray(encoded.dictionary.view(pa.binary()))
    hashes = np.fromiter(map(xxh3_64_intdigest, unique_values), np.uint64)
    return hashes.take(encoded.indices.to_numpy())


def _bloom_filter_bits(
    hashes: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash's 64-bit Bloom filter cell and a mask of its three bits."""
    one = np.uint64(1)
    masks = (
        one << (hashes >> 58) | one << (hashes >> 52 & 63) | one << (hashes >> 46 & 63)
    )
    return (hashes >> 14 & 0xFFFFFFFF) * np.uint64(num_cells) >> 32, masks
