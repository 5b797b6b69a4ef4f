"""Token alignment between two tokenizers, for cross-tokenizer model distillation.

A text is split into *groups* at the byte offsets where both tokenizers have a token boundary. Each
token from A is *linked* to every token from B in the same group. The document frequencies of linked
ID pairs form a translation table between the vocabularies, which can then score a text by how
common its links are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallyhouse.llm.corpus import temp_column_name
from tallyhouse.llm.diagonal import group_offsets
from tallyhouse.llm.ragged import Ragged, run_offsets, utf8_bytes
from tallyhouse.llm.tasks import (
    Columns,
    split_by_size,
    split_text_batches,
    with_measures,
)
from tallyhouse.llm.token_pairs import TokenizerPair, split_sides
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import ScratchSpace, materialize

PAIR_KEYS = ["a_id", "b_id"]

_LINKS_TYPE = "struct<a_id: array<int>, b_id: array<int>, uses: array<long>>"
_ALIGNMENT_SCHEMA = f"n_a long, n_b long, n_groups long, n_links long, groups string, links {_LINKS_TYPE}"
# Intermediate arrays use about 40 bytes per input byte for encoding, and 150 for alignment.
_BYTES_PER_ENCODING = 2 << 20
_BYTES_PER_STEP = 1 << 19
_ID_BITS = 20
# Above this many links in a group, count each side's distinct IDs before taking the cross product.
_MAX_PLAIN_LINKS = 256


def align(
    docs: DataFrame, byte_tokenizer: str | Path, piece_model: str | Path
) -> DataFrame:
    """Encode and align each full text with a byte-level tokenizer (A) and SentencePiece model (B).

    B prepends a space to the text, so one is also prepended for A. Special token strings are
    treated as plain text. Adds the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``groups`` (IDs formatted as ``a1,a2|b1;a3|b2,b3``) and ``links``: three parallel arrays of the
    distinct ``a_id`` and ``b_id`` pairs, in ascending order, and their occurrence counts, ``uses``.

    A text has no tokens if it is null, empty or does not round-trip exactly through both
    tokenizers. Task memory grows with the longest text, and with the product of the two sides'
    distinct ID counts within a group.
    """
    model_bytes = Path(byte_tokenizer).read_bytes(), Path(piece_model).read_bytes()
    broadcast_models = docs.sparkSession.sparkContext.broadcast(model_bytes)

    def align_batch(texts: pa.Array) -> Iterator[Columns]:
        for batch in split_text_batches(
            iter([pa.record_batch({"text": texts})]), _BYTES_PER_ENCODING
        ):
            yield from _get_aligner(*broadcast_models.value).align(batch["text"])

    return with_measures(docs, ["text"], align_batch, _ALIGNMENT_SCHEMA)


def count_linked_pairs(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` linking each ``a_id`` and ``b_id`` pair, including duplicate rows.

    ``is_best`` flags the pairs with the highest count for each ``a_id``, including ties.
    """
    pairs = aligned.select(inline(arrays_zip("links.a_id", "links.b_id")))
    pair_counts = pairs.groupBy(*PAIR_KEYS).agg(count("*").alias("documents"))
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return pair_counts.withColumn("is_best", col("documents") == max_count)


def with_link_counts(
    aligned: DataFrame, pairs: DataFrame, max_broadcast_pairs: int = 2_000_000
) -> DataFrame:
    """Replace ``links`` with ``n_best`` (links matching the best ``pairs``) and ``count_sum``.

    ``count_sum`` is the sum of ``documents`` over all links; unmatched pairs count as 0. Up to
    ``max_broadcast_pairs`` of the most frequent pairs (17 bytes each) are broadcast for a map-side
    lookup. The rest are joined, so the limit affects only speed and memory.
    """
    threshold, all_pairs_fit = _find_broadcast_threshold(pairs, max_broadcast_pairs)
    frequent = pairs.where(col("documents") >= threshold).select(
        *PAIR_KEYS, "documents", "is_best"
    )
    table = frequent.toArrow().sort_by([(name, "ascending") for name in PAIR_KEYS])
    a_ids, b_ids, *values = (column.to_numpy() for column in table.columns)
    # Append a sentinel key that never matches, so binary search always returns a valid index.
    keys = np.append(_pack_pair_keys(a_ids, b_ids), np.iinfo(np.int64).max)
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast((keys, *values))
    rare_col = temp_column_name()

    def lookup_batch(links: pa.StructArray) -> Iterator[Columns]:
        counts, unmatched = _lookup_link_counts(links, *broadcast_lookup.value)
        yield counts | {rare_col: unmatched}

    schema = f"n_best long, count_sum long, {rare_col} {_LINKS_TYPE}"
    scored = with_measures(aligned, ["links"], lookup_batch, schema).drop("links")
    if all_pairs_fit:
        return scored.drop(rare_col)
    return _with_rare_links(scored, rare_col, pairs.where(col("documents") < threshold))


def _find_broadcast_threshold(pairs: DataFrame, max_pairs: int) -> tuple[int, bool]:
    """Return the lowest power-of-two cutoff keeping at most ``max_pairs``, and whether all fit."""
    buckets = sorted(
        pairs.groupBy(length(F.bin("documents"))).count().collect(), reverse=True
    )
    for (n_bits, _), total in zip(
        buckets, accumulate(size for _, size in buckets), strict=True
    ):
        if total > max_pairs:
            return 1 << n_bits, False
    return 1, True


def _lookup_link_counts(
    links: pa.StructArray, keys: np.ndarray, doc_counts: np.ndarray, is_best: np.ndarray
) -> tuple[dict, pa.StructArray]:
    """Return the aggregated counts for links found in ``keys``, and the unmatched links."""
    a_ids, b_ids, uses = (lists.flatten().to_numpy() for lists in links.flatten())
    queries = Ragged.of(
        _pack_pair_keys(a_ids, b_ids), links.field("uses").value_lengths().to_numpy()
    )
    indices = np.searchsorted(keys, queries.values)
    is_matched = keys.take(indices) == queries.values
    matched = Ragged(indices, queries.offsets).where(is_matched)
    counts = {
        name: matched.sums(uses[is_matched] * values.take(matched.values))
        for name, values in (("n_best", is_best), ("count_sum", doc_counts))
    }
    return counts, _unpack_links(queries.where(~is_matched), uses[~is_matched])


def _with_rare_links(scored: DataFrame, rare_col: str, pairs: DataFrame) -> DataFrame:
    """Join the links in ``rare_col`` to ``pairs`` and add their counts to the totals."""
    row_id = temp_column_name()
    delta_col = temp_column_name()
    weights = {"n_best": col("is_best").cast("long"), "count_sum": col("documents")}
    sums = (F.sum(col("uses") * weight).alias(name) for name, weight in weights.items())
    with ScratchSpace(scored.sparkSession) as scratch:
        df = scratch.save(scored.withColumn(row_id, monotonically_increasing_id()))
        links = df.select(row_id, f"{rare_col}.*").select(
            row_id, inline(arrays_zip(*PAIR_KEYS, "uses"))
        )
        joined = skew_join(links, pairs, PAIR_KEYS, spread_by=[row_id])
        deltas = joined.groupBy(row_id).agg(struct(*sums).alias(delta_col))
        totals = {
            name: col(name) + coalesce(col(delta_col)[name], lit(0)) for name in weights
        }
        return materialize(
            df.join(deltas, row_id, "left")
            .withColumns(totals)
            .drop(row_id, rare_col, delta_col)
        )


class _Aligner:
    def __init__(self, byte_tokenizer: bytes, piece_model: bytes) -> None:
        self._tokenizers = TokenizerPair(byte_tokenizer, piece_model)
        self._token_sizes = [
            vocab.lengths.astype(np.int32) for vocab in self._tokenizers.spellings
        ]
        self._ids = max(map(len, self._token_sizes))
        if self._ids > 1 << _ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << _ID_BITS} ids")
        self._labels = pa.array(
            f"{token_id}{sep}" for sep in ",|;" for token_id in range(self._ids)
        )

    def align(self, texts: pa.Array) -> Iterator[Columns]:
        segments, offsets = self._tokenizers.encode(texts)
        sizes = pc.binary_length(texts).to_numpy() + 1
        for start, end in split_by_size(sizes, _BYTES_PER_STEP):
            bounds = segments.offsets[offsets[start] : offsets[end] + 1]
            batch = Ragged(segments.values[bounds[0] : bounds[-1]], bounds - bounds[0])
            text_segments = Ragged(
                np.arange(len(batch)), offsets[start : end + 1] - offsets[start]
            )
            yield self._align(
                *self._whole(*split_sides(batch), text_segments, sizes[start:end])
            )

    def _whole(
        self, a: Ragged, b: Ragged, segments: Ragged, sizes: np.ndarray
    ) -> tuple[Ragged, ...]:
        """Drop all segments of any text that contains a word with no tokens."""
        is_complete = (
            a.joined(segments.offsets).sums(self._token_sizes[0].take(a.values))
            == sizes
        )
        if is_complete.all():
            return a, b, segments
        valid_segments = segments.where(is_complete[segments.owners])
        return (
            a.take(valid_segments.values),
            b.take(valid_segments.values),
            valid_segments,
        )

    def _align(self, a: Ragged, b: Ragged, segments: Ragged) -> Columns:
        end_offsets = (
            Ragged(np.cumsum(sizes.take(ids.values), dtype=np.int32), ids.offsets)
            for ids, sizes in zip((a, b), self._token_sizes, strict=True)
        )
        groups_a, groups_b = map(
            Ragged, (a.values, b.values), group_offsets(*end_offsets)
        )
        text_offsets = np.searchsorted(groups_a.offsets, a.offsets[segments.offsets])
        link_counts = Ragged(groups_a.lengths * groups_b.lengths, text_offsets)
        return {
            "n_a": a.joined(segments.offsets).lengths,
            "n_b": b.joined(segments.offsets).lengths,
            "n_groups": link_counts.lengths,
            "n_links": link_counts.sums(link_counts.values),
            "groups": self._spelled(groups_a, groups_b, text_offsets),
            "links": _distinct_links(groups_a, groups_b, link_counts),
        }

    def _spelled(self, a: Ragged, b: Ragged, text_offsets: np.ndarray) -> pa.Array:
        bounds = a.offsets + b.offsets
        labels = np.empty(len(a.values) + len(b.values), np.int32)
        labels[Ragged.ranges(bounds[:-1], a.lengths).values] = a.values
        labels[Ragged.ranges(bounds[1:] - b.lengths, b.lengths).values] = b.values
        labels[bounds[:-1] + a.lengths - 1] += self._ids
        labels[bounds[1:] - 1] += 2 * self._ids
        formatted = (
            utf8_bytes(self._labels.take(labels))
            .joined(bounds[text_offsets])
            .to_binary()
        )
        return pc.binary_slice(formatted, 0, -1).view(pa.string())


@lru_cache(maxsize=1)
def _get_aligner(byte_tokenizer: bytes, piece_model: bytes) -> _Aligner:
    return _Aligner(byte_tokenizer, piece_model)


def _distinct_links(a: Ragged, b: Ragged, link_counts: Ragged) -> pa.StructArray:
    """Count each distinct ID pair per text, given both sides' groups and their ``link_counts``."""
    is_small = link_counts.values <= _MAX_PLAIN_LINKS
    text_keys = link_counts.owners << 2 * _ID_BITS
    b_indices = Ragged.ranges(
        b.offsets.take(a.owners), (b.lengths * is_small).take(a.owners)
    )
    keys = np.repeat(
        text_keys.take(a.owners) | _pack_pair_keys(a.values, 0), b_indices.lengths
    )
    keys |= b.values.take(b_indices.values)
    keys.sort()
    runs = run_offsets(keys)
    partial_counts = [(keys[runs[:-1]], np.diff(runs))]
    large = np.flatnonzero(~is_small)
    for text_key, *ids in zip(
        text_keys[large], a.take(large), b.take(large), strict=True
    ):
        (a_ids, a_uses), (b_ids, b_uses) = map(np.unique_counts, ids)
        partial_counts.append(
            (
                text_key | _pack_pair_keys(a_ids[:, None], b_ids),
                np.outer(a_uses, b_uses),
            )
        )
    keys, uses = (
        np.concatenate(arrays, axis=None)
        for arrays in zip(*partial_counts, strict=True)
    )
    if len(large):
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        keys = keys[order[runs[:-1]]]
        uses = np.add.reduceat(uses[order], runs[:-1])
    text_offsets = np.searchsorted(
        keys, np.arange(len(link_counts) + 1) << 2 * _ID_BITS
    )
    return _unpack_links(Ragged(keys, text_offsets), uses)


def _pack_pair_keys(a_ids: np.ndarray, b_ids: np.ndarray | int) -> np.ndarray:
    return a_ids.astype(np.int64) << _ID_BITS | b_ids


def _unpack_links(keys: Ragged, uses: np.ndarray) -> pa.StructArray:
    ids = (
        (keys.values >> shift & (1 << _ID_BITS) - 1).astype(np.int32)
        for shift in (_ID_BITS, 0)
    )
    lists = [Ragged(values, keys.offsets).to_lists() for values in (*ids, uses)]
    return pa.StructArray.from_arrays(lists, [*PAIR_KEYS, "uses"])
