"""Remove substrings from each document that already occur in an earlier document.

This produces the same result as a global suffix array over the corpus (Lee et al., 2022) without
building one on a single node. A *window* is the first ``min_bytes`` of a suffix, and its *key* is
the hash of its minimizer (its lowest-ranked byte n-gram). Equal windows have equal keys, so the
suffixes of each key can be sorted independently. Adjacent windows usually share a key, and are
shuffled together as one *piece* of text.

1. Shuffle only the keys to find those shared by multiple documents, which filters out most text.
   A task that sees a key in many documents flags it as *hot*, emits it to those documents, and
   forwards a single record by key.
2. Shuffle the pieces with shared keys by key and sort their suffixes. In each run of equal windows,
   mark all but those of the first document for removal. Pieces are deduplicated before every
   shuffle. Pieces with a hot key are partitioned by content instead, and are only deduplicated.
3. Repartition the windows of the distinct hot pieces by window hash and sort them the same way.
4. Shuffle the removals by document and merge them into spans.

``open`` records are partitioned by key. ``settled`` records are partitioned by document, so bucket
size does not grow with the number of copies of a substring.

Pieces overlap, and a larger corpus has more shared keys and needs more shuffles, so the total
shuffle size can be many times the input size. Keys are therefore partitioned into sequential passes
called *sweeps*, each of which frees its shuffle files before the next starts. After step 1 the texts
are checkpointed with annotations of their piece positions (the ``notes`` column), so later sweeps
do not have to repeat the join or the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    isnull,
    length,
    listagg,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import temp_column_name
from tallyhouse.llm.expressions import let
from tallyhouse.llm.ragged import (
    Ragged,
    tail_mask,
    run_offsets,
    sliding_minima,
    utf8_bytes,
)
from tallyhouse.llm.records import Buckets, Records, records
from tallyhouse.llm.suffix_sort import sort_suffixes
from tallyhouse.llm.tasks import Columns, map_batches, split_by_size, split_text_batches
from tallyhouse.llm.words import GOLDEN_RATIO_64, byte_hashes
from tallyhouse.plans.checkpoints import ScratchSpace, materialize
from tallyhouse.session import settings

_WINDOWS_PER_STEP = 1 << 16
_PIECES_PER_SORT = 1 << 15
_BYTES_PER_BUFFER = 1 << 20
_MIN_SWEEP_BYTES = 256 << 20
# The low bits of a rank, which store the n-gram's position within a chunk.
_POSITION_MASK = 2 * _WINDOWS_PER_STEP - 1

_OCCURRENCE_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8"), ("is_hot", "?")])
# The lowest bit of a key is not part of its hash. In settled records, it flags a hot key.
_HOT_KEY_FLAG = np.uint64(1)
_SHARED_KEY_DTYPE = np.dtype([("doc_id", "i8"), ("key", "u8")])
_POSITION_FIELDS = [("doc_id", "i8"), ("text_hash", "i4"), ("start", "i4")]
# Windows to remove, unconditionally if ``like`` is -1. Otherwise they repeat the ``period`` source
# windows starting at ``like``, and are removed only where their source windows are.
_REMOVAL_DTYPE = np.dtype(
    [*_POSITION_FIELDS, ("windows", "i4"), ("like", "i4"), ("period", "u1")]
)
# A piece that starts ``skip`` windows after the previous one. ``tag`` is the low bits of its key.
_ANNOTATION_DTYPE = np.dtype(
    [("skip", "i4"), ("windows", "u1"), ("lead", "u1"), ("tag", "u2")]
)
_ANNOTATED_TEXTS_SCHEMA = (
    "doc_id long, text_hash int, text string, notes binary, load long"
)
_SPANS_SCHEMA = "doc_id long, text_hash int, spans array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 2 << 20,
    hot_copies: int = 4096,
    fanout: int = 512,
    sweep_bytes: int | None = None,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a lower id.

    Adds ``n_bytes``, the maximal ``removed_spans`` as UTF-8 offsets with exclusive ends, and
    ``kept_bytes``, which may begin or end mid-character. Matches are computed on the original input
    and never cross document boundaries.

    The other parameters affect only speed, memory and disk usage. The keys for about
    ``bucket_bytes`` of text are sorted together, a key in more than about ``hot_copies`` documents
    is spread across buckets, and one shuffle splits a batch into at most ``fanout`` parts. Each
    sweep shuffles about ``sweep_bytes`` before compression: by default 2.25 times the text size,
    and at least 256 MB.

    Texts are searched in full, in chunks of bounded size, and null text is treated as empty. Repeats
    within a document are kept, and rows with the same id are not deduplicated against each other.
    Rows with a null id are excluded from matching.
    """
    if not 8 <= min_bytes <= 400 or fanout < 2:
        raise ValueError("min_bytes must be from 8 to 400, and fanout at least 2")
    if sweep_bytes is not None and sweep_bytes < 1:
        raise ValueError("sweep_bytes must be positive")
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    search = _DuplicateSearch(
        min_bytes, total_bytes, total_bytes // bucket_bytes | 1, hot_copies, fanout
    )
    max_shuffle_bytes = sweep_bytes or max(9 * total_bytes // 4, _MIN_SWEEP_BYTES)
    with ScratchSpace(docs.sparkSession) as scratch:
        annotated = _annotate_texts(
            texts, search.divided(search.key_load, max_shuffle_bytes), scratch
        )
        sweeps = search.divided(
            annotated.agg(F.sum("load")).first()[0] or 0, max_shuffle_bytes
        )
        spans = materialize(
            _merge_spans(
                [
                    scratch.save(_find_duplicate_spans(annotated, sweep))
                    for sweep in sweeps
                ]
            )
        )

    match_col = temp_column_name()
    join_condition = [
        col("doc_id") == col(match_col)["doc_id"],
        F.hash("text") == col(match_col)["text_hash"],
    ]
    joined = docs.join(
        spans.select(struct("*").alias(match_col)), join_condition, "left"
    )
    data = coalesce("text", lit("")).cast("binary")
    removed_spans = coalesce(col(match_col)["spans"], array())
    new_columns = {
        "n_bytes": length(data).cast("long"),
        "removed_spans": removed_spans,
        "kept_bytes": when(isnull(match_col), data).otherwise(
            _remove_spans(data, removed_spans)
        ),
    }
    return joined.withColumns(new_columns).drop(match_col)


def _annotate_texts(
    texts: DataFrame, sweeps: list[_DuplicateSearch], scratch: ScratchSpace
) -> DataFrame:
    """Checkpoint the texts that share keys, with piece annotations and estimated shuffle bytes."""
    with ScratchSpace(texts.sparkSession) as key_scratch:
        shared_keys = reduce(
            DataFrame.union,
            [key_scratch.save(_find_shared_keys(texts, sweep)) for sweep in sweeps],
        )
        key_aggs = [listagg(name).alias(name) for name in ("keys", "hot_keys")]
        texts_with_keys = texts.join(
            shared_keys.repartition("doc_id").groupBy("doc_id").agg(*key_aggs), "doc_id"
        )
        annotated = map_batches(
            texts_with_keys.withColumn("text_hash", F.hash("text")),
            sweeps[0].notes,
            _ANNOTATED_TEXTS_SCHEMA,
        )
        with settings(
            texts.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
        ):
            return scratch.save(annotated)


def _find_shared_keys(texts: DataFrame, search: _DuplicateSearch) -> DataFrame:
    """Return each document's ``keys`` that also occur in another document, and its ``hot_keys``."""
    by_key = search.sighting_buckets
    by_document = search.shared_key_buckets
    occurrences = map_batches(texts, search.sightings, by_key.schema)
    shared_keys = by_key.deliver(
        occurrences, search.shared, by_document.schema, search.without_hot
    )
    schema = "doc_id long, keys binary, hot_keys binary"
    return by_document.deliver(shared_keys, search.key_lists, schema)


def _find_duplicate_spans(texts: DataFrame, search: _DuplicateSearch) -> DataFrame:
    """Return the ``spans`` to remove from each text, based on its shared keys."""
    buckets = search.piece_buckets

    def shuffle_and_deduplicate(packed_df: DataFrame) -> DataFrame:
        return buckets.deliver(
            packed_df,
            search.cuts,
            buckets.schema,
            lambda parts, _: search.without_equal(parts),
        )

    hot_windows = shuffle_and_deduplicate(
        map_batches(texts, search.pieces, buckets.schema)
    )
    return buckets.deliver(
        shuffle_and_deduplicate(hot_windows), search.spans, _SPANS_SCHEMA
    )


def _merge_spans(span_dfs: list[DataFrame]) -> DataFrame:
    """Union the ``spans`` of each text, merging those that overlap or are adjacent."""
    key_cols = ["doc_id", "text_hash"]
    bound_cols = ["start", "end"]
    start, end = map(col, bound_cols)
    # With starts and ends sorted independently, a start greater than the previous end marks a gap.
    starts = F.filter(start, lambda offset, i: (i == 0) | (offset > get(end, i - 1)))
    ends = F.filter(
        end, lambda offset, i: (i == F.size(end) - 1) | (get(start, i + 1) > offset)
    )
    return (
        reduce(DataFrame.union, span_dfs)
        .select(*key_cols, *(col("spans")[bound].alias(bound) for bound in bound_cols))
        .repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(
            *(
                sort_array(flatten(collect_list(bound))).alias(bound)
                for bound in bound_cols
            )
        )
        .select(
            *key_cols,
            arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
        )
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def hex_encode_gaps(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(text_bytes)))
        return zip_with(
            starts,
            ends,
            lambda start, end: F.hex(substring(text_bytes, start + 1, end - start)),
        )

    # Round-trip through hex because array_join supports strings but not binary values.
    return unhex(array_join(let(data, hex_encode_gaps), ""))


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side steps of the duplicate search, in pipeline order, for the keys of one sweep."""

    window: int
    text_bytes: int
    buckets: int
    hot_copies: int
    fanout: int
    sweep: int = 0
    sweeps: int = 1

    def divided(
        self, payload_bytes: int, max_shuffle_bytes: int
    ) -> list[_DuplicateSearch]:
        """Split the payload into the fewest sweeps that each shuffle at most ``max_shuffle_bytes``."""
        for num_sweeps in count(1):
            candidate = replace(
                self, buckets=self.buckets // num_sweeps | 1, sweeps=num_sweeps
            )
            if (
                payload_bytes * candidate.piece_buckets.shuffles
                <= max_shuffle_bytes * num_sweeps
            ):
                return [replace(candidate, sweep=sweep) for sweep in range(num_sweeps)]

    @property
    def key_load(self) -> int:
        """Estimated payload bytes of the shared-key search, assuming every key is shared."""
        return (
            self.text_bytes
            // self._stride
            * (_OCCURRENCE_DTYPE.itemsize + _SHARED_KEY_DTYPE.itemsize)
        )

    @property
    def sighting_buckets(self) -> Buckets:
        return Buckets(
            {"open": _OCCURRENCE_DTYPE, "settled": _SHARED_KEY_DTYPE},
            self.buckets,
            self.fanout,
        )

    @property
    def shared_key_buckets(self) -> Buckets:
        return Buckets({"settled": _SHARED_KEY_DTYPE}, self.buckets, self.fanout)

    @property
    def piece_buckets(self) -> Buckets:
        return Buckets(
            {"open": self._piece, "settled": _REMOVAL_DTYPE}, self.buckets, self.fanout
        )

    @property
    def _gram(self) -> int:
        return max(8, 2 * self.window // 5)

    @property
    def _stride(self) -> int:
        """Mean number of windows per piece in non-repetitive text."""
        return (self.window - self._gram + 2) // 2

    @property
    def _piece(self) -> np.dtype:
        """Piece dtype. ``data`` holds the window count, the minimizer offset and the text bytes."""
        return np.dtype(
            [
                ("key", "u8"),
                *_POSITION_FIELDS,
                ("data", "u1", 2 + 2 * self.window - self._gram),
            ]
        )

    def _is_own(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys, or tags, assigned to this sweep."""
        return (keys.astype(_ANNOTATION_DTYPE["tag"]) >> 1) % np.uint32(
            self.sweeps
        ) == self.sweep

    def sightings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield one occurrence record per key and document."""
        for batch in split_text_batches(batches):
            texts = utf8_bytes(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            occurrences = [np.zeros(0, _OCCURRENCE_DTYPE)]
            num_shards = self.text_bytes // (len(texts.values) + 1) + 1
            for keys, text_indices, *_ in self._split(texts):
                run_starts = run_offsets(keys, text_indices)[:-1]
                run_starts = run_starts.compress(self._is_own(keys[run_starts]))
                occurrences.append(
                    records(
                        _OCCURRENCE_DTYPE,
                        key=keys[run_starts],
                        doc_id=doc_ids[text_indices[run_starts]],
                    )
                )
            parts = {
                "open": np.concatenate(occurrences),
                "settled": np.zeros(0, _SHARED_KEY_DTYPE),
            }
            yield self.sighting_buckets.pack(self.without_hot(parts, num_shards))

    def without_hot(self, parts: Records, num_shards: int) -> Records:
        """Move keys to ``settled`` if they would be hot across ``num_shards`` shards like this one.

        One flagged occurrence per hot key stays in ``open`` to propagate the flag to the key's
        other documents.
        """
        hot_threshold = max(self.hot_copies // min(num_shards, self.fanout), 1)
        by_key = _group_by_key(parts["open"], hot_threshold)
        is_hot = by_key.values["is_hot"]
        return {
            "open": by_key.values.compress(~is_hot | (by_key.places == 0)),
            "settled": np.concatenate(
                [parts["settled"], _to_shared_keys(by_key.values.compress(is_hot))]
            ),
        }

    def shared(self, bucket: Records) -> Columns:
        """Emit each hot or shared key to every document that contains it."""
        by_key = _group_by_key(bucket["open"], self.hot_copies)
        is_shared = (by_key.lengths > 1)[by_key.owners] | by_key.values["is_hot"]
        shared_keys = np.concatenate(
            [bucket["settled"], _to_shared_keys(by_key.values.compress(is_shared))]
        )
        return self.shared_key_buckets.pack({"settled": shared_keys})

    def key_lists(self, bucket: Records) -> Columns:
        """Return one row per document, with its shared keys as raw bytes.

        Regular keys are truncated to 32 bits, since a false positive only adds a harmless extra
        piece. Hot keys must match exactly.
        """
        shared_keys = bucket["settled"].take(np.argsort(bucket["settled"]["doc_id"]))
        keys = Ragged(shared_keys["key"], run_offsets(shared_keys["doc_id"]))
        is_hot = keys.values & _HOT_KEY_FLAG > 0
        return {
            "doc_id": shared_keys["doc_id"][keys.offsets[:-1]],
            "keys": Ragged(_low_32_bits(keys.values), keys.offsets)
            .where(~is_hot)
            .to_binary(),
            "hot_keys": keys.where(is_hot).to_binary(),
        }

    def notes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Replace each text's key lists with piece annotations covering all sweeps."""
        for batch in split_text_batches(batches):
            row_indices = pa.array(np.arange(len(batch)))
            indexed_batch = batch.drop_columns("doc_id").append_column(
                "doc_id", row_indices
            )
            chunks, (counts, payload_bytes) = [
                np.zeros(0, _ANNOTATION_DTYPE)
            ], np.zeros((2, len(batch)), np.int64)
            for pieces in _rebatch(self._wanted(indexed_batch), _PIECES_PER_SORT):
                header_fields = {
                    "windows": pieces["data"][:, 0],
                    "lead": pieces["data"][:, 1],
                }
                chunks.append(
                    records(
                        _ANNOTATION_DTYPE,
                        skip=pieces["start"],
                        tag=pieces["key"],
                        **header_fields,
                    )
                )
                np.add.at(counts, pieces["doc_id"], 1)
                np.add.at(payload_bytes, pieces["doc_id"], self._loads(pieces))
            piece_annotations = Ragged.of(np.concatenate(chunks), counts)
            ends = (
                piece_annotations.values["skip"] + piece_annotations.values["windows"]
            ) * ~tail_mask(piece_annotations, 1)
            piece_annotations.values["skip"][1:] -= ends[:-1]
            passthrough = {
                name: batch[name] for name in ("doc_id", "text_hash", "text")
            }
            yield {
                **passthrough,
                "notes": piece_annotations.to_binary(),
                "load": payload_bytes,
            }

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield distinct pieces with shared keys, and the removals from map-side deduplication."""
        candidates = (
            pieces
            for batch in split_text_batches(batches)
            for pieces in self._wanted(batch)
        )
        for pieces in _rebatch(candidates, _PIECES_PER_SORT):
            deduped = self.without_equal(
                {"open": pieces, "settled": np.zeros(0, _REMOVAL_DTYPE)}
            )
            keys = deduped["open"]["key"]
            data = deduped["open"]["data"]
            hot_indices = np.flatnonzero(keys & _HOT_KEY_FLAG)
            keys[hot_indices] = _hash_rows(data[hot_indices]) | _HOT_KEY_FLAG
            yield self.piece_buckets.pack(deduped)

    def without_equal(self, parts: Records) -> Records:
        """Keep the first of equal pieces, ordered by key and document; convert the rest to removals."""
        pieces = parts["open"]
        pieces = pieces.take(
            np.lexsort([pieces[name] for name in ("text_hash", "doc_id", "key")])
        )
        groups = _group_equal_pieces(pieces)
        order = groups.values
        position = {name: pieces[name][order] for name, _ in _POSITION_FIELDS}
        doc_ids, text_hashes, starts = position.values()
        is_later_doc = doc_ids > doc_ids[groups.offsets[groups.owners]]
        by_text = Ragged(starts, run_offsets(groups.owners, doc_ids, text_hashes))
        source_starts = np.where(
            is_later_doc, -1, starts[by_text.offsets[by_text.owners]]
        )
        is_duplicate = is_later_doc | (by_text.places > 0)
        window_counts = pieces["data"][order, 0]
        removals = records(
            _REMOVAL_DTYPE,
            **position,
            windows=window_counts,
            like=source_starts,
            period=window_counts * ~is_later_doc,
        )
        return {
            "open": np.delete(pieces, order[is_duplicate]),
            "settled": np.concatenate(
                [
                    parts["settled"],
                    _merge_adjacent_removals(removals.compress(is_duplicate)),
                ]
            ),
        }

    def cuts(self, bucket: Records) -> Columns:
        """Emit removals for windows found in an earlier document. Hot windows stay in ``open``."""
        deduped = self.without_equal(bucket)
        is_hot = deduped["open"]["key"] & _HOT_KEY_FLAG > 0
        regular_pieces = deduped["open"].compress(~is_hot)
        hot_pieces = deduped["open"].compress(is_hot)
        docs_by_key = Ragged(
            regular_pieces["doc_id"], run_offsets(regular_pieces["key"])
        )
        is_shared = (
            docs_by_key.values[docs_by_key.offsets[:-1]]
            < docs_by_key.values[docs_by_key.offsets[1:] - 1]
        )
        shared_pieces = Ragged(regular_pieces, docs_by_key.offsets).take(
            np.flatnonzero(is_shared)
        )
        chunk_bounds = split_by_size(
            shared_pieces.sums(shared_pieces.values["data"][:, 0]), _WINDOWS_PER_STEP
        )
        removals = [
            self._cut_windows(shared_pieces.take(np.arange(*bounds)))
            for bounds in chunk_bounds
        ]

        pack = self.piece_buckets.pack
        all_removals = np.concatenate([deduped["settled"], *removals])
        packed_chunks = [pack({"open": hot_pieces[:0], "settled": all_removals})]
        for start, end in split_by_size(hot_pieces["data"][:, 0], _WINDOWS_PER_STEP):
            hot_windows = {
                "open": self._singles(hot_pieces[start:end]),
                "settled": all_removals[:0],
            }
            packed_chunks.append(pack(self.without_equal(hot_windows)))
        return {
            name: [value for chunk in packed_chunks for value in chunk[name]]
            for name in packed_chunks[0]
        }

    def spans(self, bucket: Records) -> Columns:
        """Merge each text's removals into spans, using one offset space for the bucket's texts."""
        removals = _merge_adjacent_removals(bucket["settled"])
        by_text = Ragged(
            removals, run_offsets(removals["doc_id"], removals["text_hash"])
        )
        max_ends = np.maximum(
            removals["start"] + removals["windows"],
            removals["like"] + removals["period"],
        )
        extents = np.maximum.reduceat(max_ends, by_text.offsets[:-1]) + self.window
        text_offsets = np.cumulative_sum(extents, dtype=np.int64, include_initial=True)
        transitions = [np.zeros(0, np.int64)]
        for start, end in split_by_size(extents, _BYTES_PER_BUFFER):
            chunk = slice(by_text.offsets[start], by_text.offsets[end])
            base_offset = text_offsets[start]
            local_offsets = text_offsets[by_text.owners[chunk]] - base_offset
            is_removed = _build_removal_mask(
                removals[chunk], local_offsets, text_offsets[end] - base_offset
            )
            transitions.append(
                base_offset + np.flatnonzero(np.diff(is_removed, prepend=False))
            )

        runs = np.concatenate(transitions).reshape(-1, 2) + [0, self.window - 1]
        has_gap = np.ones(len(runs) + 1, bool)
        has_gap[1:-1] = runs[1:, 0] > runs[:-1, 1]
        starts = runs[has_gap[:-1], 0]
        ends = runs[has_gap[1:], 1]
        text_indices = np.searchsorted(text_offsets, starts, "right") - 1
        bounds = [
            (bound - text_offsets[text_indices]).astype(np.int32)
            for bound in (starts, ends)
        ]
        offsets = run_offsets(text_indices)
        first_removals = removals.take(by_text.offsets[text_indices[offsets[:-1]]])
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return {
            "doc_id": first_removals["doc_id"].copy(),
            "text_hash": first_removals["text_hash"].copy(),
            "spans": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
        }

    def _split(self, texts: Ragged) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each piece's key, text index, start, window count and minimizer offset, in chunks."""
        data = texts.values
        ngrams_per_window = self.window - self._gram + 1
        crosses_end = tail_mask(texts, self.window - 1)
        for chunk_start in range(0, len(data) - self.window + 1, _WINDOWS_PER_STEP):
            chunk_end = min(
                chunk_start + _WINDOWS_PER_STEP + ngrams_per_window - 1,
                len(data) - self._gram + 1,
            )
            minimizer_positions = (
                sliding_minima(
                    _ranks(data, chunk_start, chunk_end, self._gram), ngrams_per_window
                )
                & _POSITION_MASK
            )
            minimizer_positions[
                crosses_end[chunk_start : chunk_start + len(minimizer_positions)]
            ] = -1
            runs = run_offsets(minimizer_positions)
            is_piece = minimizer_positions[runs[:-1]] >= 0
            starts = runs[:-1][is_piece]
            window_counts = np.diff(runs)[is_piece]
            keys = (
                byte_hashes(
                    data[chunk_start:],
                    minimizer_positions[starts].astype(np.intp),
                    self._gram,
                )
                & ~_HOT_KEY_FLAG
            )
            text_indices = (
                np.searchsorted(texts.offsets, chunk_start + starts, "right") - 1
            )
            yield keys, text_indices, chunk_start + starts, window_counts, minimizer_positions[
                starts
            ] - starts

    def _listed(
        self, batch: pa.RecordBatch, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Filter the output of ``_split`` to pieces whose key is in ``keys`` or ``hot_keys``."""
        regular_keys = np.sort(
            np.frombuffer(utf8_bytes(batch["keys"]).values, np.uint32)
        )
        hot_keys = np.sort(
            np.frombuffer(utf8_bytes(batch["hot_keys"]).values, np.uint64)
        )
        for keys, *piece_fields in self._split(texts):
            is_hot = _isin_sorted(keys | _HOT_KEY_FLAG, hot_keys)
            selected = np.flatnonzero(
                is_hot | _isin_sorted(_low_32_bits(keys), regular_keys)
            )
            yield tuple(
                field[selected]
                for field in (keys | is_hot * _HOT_KEY_FLAG, *piece_fields)
            )

    def _noted(
        self, batch: pa.RecordBatch, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Decode this sweep's pieces from the annotations, in the same format as ``_split``."""
        raw = utf8_bytes(batch["notes"])
        piece_annotations = np.frombuffer(raw.values, _ANNOTATION_DTYPE)
        offsets = raw.offsets // _ANNOTATION_DTYPE.itemsize
        cumulative_windows = np.cumulative_sum(
            piece_annotations["skip"] + piece_annotations["windows"],
            include_initial=True,
        )
        for chunk_start in range(0, len(piece_annotations), _PIECES_PER_SORT):
            selected = chunk_start + np.flatnonzero(
                self._is_own(piece_annotations["tag"][chunk_start:][:_PIECES_PER_SORT])
            )
            text_indices = np.searchsorted(offsets, selected, "right") - 1
            window_counts, minimizer_offsets = (
                piece_annotations[name][selected].astype(np.int64)
                for name in ("windows", "lead")
            )
            starts = (
                texts.offsets[text_indices]
                + cumulative_windows[selected + 1]
                - cumulative_windows[offsets[text_indices]]
                - window_counts
            )
            keys = (
                byte_hashes(texts.values, starts + minimizer_offsets, self._gram)
                & ~_HOT_KEY_FLAG
            )
            yield keys | piece_annotations["tag"][
                selected
            ] & _HOT_KEY_FLAG, text_indices, starts, window_counts, minimizer_offsets

    def _wanted(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the pieces referenced by a batch's annotations or key lists, with hot keys flagged."""
        texts = utf8_bytes(batch["text"])
        width = self._piece["data"].shape[0]
        views = sliding_window_view(np.pad(texts.values, (2, width)), width)
        locate_pieces = self._noted if "notes" in batch.column_names else self._listed
        for (
            keys,
            text_indices,
            starts,
            window_counts,
            minimizer_offsets,
        ) in locate_pieces(batch, texts):
            data = views[starts] * (
                np.arange(width) <= window_counts[:, None] + self.window
            )
            data[:, 0], data[:, 1] = window_counts, minimizer_offsets
            id_fields = {
                name: batch[name].to_numpy()[text_indices]
                for name in ("doc_id", "text_hash")
            }
            local_starts = starts - texts.offsets[text_indices]
            yield records(
                self._piece, key=keys, start=local_starts, data=data, **id_fields
            )

    def _loads(self, pieces: np.ndarray) -> np.ndarray:
        """Estimate the shuffle payload bytes per piece, including its hot windows and removals."""
        _, distinct_indices = np.unique(_hash_rows(pieces["data"]), return_index=True)
        window_counts = pieces["data"][:, 0].astype(np.int64)
        hot_window_counts = (window_counts * (pieces["key"] & _HOT_KEY_FLAG > 0))[
            distinct_indices
        ]
        payload_bytes = 2 * _REMOVAL_DTYPE.itemsize * window_counts // self._stride
        payload_bytes[distinct_indices] += self._piece.itemsize + hot_window_counts * (
            self._piece.itemsize + _REMOVAL_DTYPE.itemsize
        )
        return payload_bytes

    def _singles(self, pieces: np.ndarray) -> np.ndarray:
        """Explode pieces into single-window pieces, keyed by window hash."""
        windows = Ragged.ranges(np.zeros(len(pieces), np.int64), pieces["data"][:, 0])
        views = sliding_window_view(pieces["data"][:, 2:], self.window, axis=1)
        window_bytes = views[windows.owners, windows.values]
        keys = _hash_rows(window_bytes)
        position = {name: pieces[name][windows.owners] for name, _ in _POSITION_FIELDS}
        position["start"] += windows.values
        exploded = records(self._piece, key=keys & ~_HOT_KEY_FLAG, **position)
        exploded["data"][:, 0], exploded["data"][:, 2 : 2 + self.window] = (
            1,
            window_bytes,
        )
        return exploded

    def _cut_windows(self, by_key: Ragged) -> np.ndarray:
        """Find removals by sorting suffixes per key and minimizer offset, earlier documents first."""
        pieces = by_key.values
        data = np.ascontiguousarray(by_key.values["data"])
        windows = Ragged.ranges(np.zeros(len(pieces), np.int64), data[:, 0])
        bucket_ids = ((by_key.owners << 8) + data[:, 1])[
            windows.owners
        ] - windows.values
        order = np.argsort(bucket_ids, kind="stable")
        piece_indices = windows.owners[order]
        offsets = windows.values[order]
        buckets = Ragged(
            piece_indices * data.shape[1] + 2 + offsets, run_offsets(bucket_ids[order])
        )
        groups = sort_suffixes(data.ravel(), buckets, self.window)
        doc_ids = pieces["doc_id"][piece_indices[groups.values]]
        duplicates = groups.values[doc_ids > doc_ids[groups.offsets[groups.owners]]]
        position = {
            name: pieces[name][piece_indices[duplicates]]
            for name, _ in _POSITION_FIELDS
        }
        position["start"] += offsets[duplicates]
        return _merge_adjacent_removals(
            records(_REMOVAL_DTYPE, **position, windows=1, like=-1)
        )


def _ranks(data: np.ndarray, start: int, end: int, ngram_size: int) -> np.ndarray:
    """Rank a chunk's n-grams by a short hash, cheap enough to rerun each sweep, then by position."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = np.zeros(end - start, "u8")
    for offset in [*range(0, ngram_size - 8, 8), ngram_size - 8]:
        hashes += words[start + offset : end + offset]
        hashes *= GOLDEN_RATIO_64
    hashes >>= 32
    return hashes.astype(np.int32) & ~_POSITION_MASK | np.arange(
        end - start, dtype=np.int32
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    width = rows.shape[1]
    return byte_hashes(rows.ravel(), np.arange(len(rows)) * width, width)


def _group_by_key(occurrences: np.ndarray, hot_threshold: int) -> Ragged:
    """Group occurrences by key, deduplicating adjacent ones from the same document.

    A whole group is flagged as hot if any member is, or if its size exceeds ``hot_threshold``.
    """
    ordered = occurrences.take(np.argsort(occurrences["key"]))
    hot_keys = ordered["key"][ordered["is_hot"]]
    ordered = ordered.take(run_offsets(ordered["key"], ordered["doc_id"])[:-1])
    by_key = Ragged(ordered, run_offsets(ordered["key"]))
    is_hot = by_key.lengths > hot_threshold
    is_hot[np.searchsorted(ordered["key"][by_key.offsets[:-1]], hot_keys)] = True
    ordered["is_hot"] = is_hot[by_key.owners]
    return by_key


def _to_shared_keys(occurrences: np.ndarray) -> np.ndarray:
    flagged_keys = occurrences["key"] | occurrences["is_hot"] * _HOT_KEY_FLAG
    return records(_SHARED_KEY_DTYPE, doc_id=occurrences["doc_id"], key=flagged_keys)


def _low_32_bits(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _rebatch(chunks: Iterator[np.ndarray], batch_size: int) -> Iterator[np.ndarray]:
    """Regroup records into arrays of ``batch_size``, followed by one array with the remainder."""
    buffered = []
    for chunk in chunks:
        buffered.append(chunk)
        while sum(map(len, buffered)) >= batch_size:
            batch, remainder = np.split(np.concatenate(buffered), [batch_size])
            buffered = [remainder]
            yield batch
    if buffered:
        yield np.concatenate(buffered)


def _group_equal_pieces(pieces: np.ndarray) -> Ragged:
    """Group the indices of equal pieces within each key. Adjacent duplicates are sorted only once."""
    width = pieces["data"].shape[1]
    piece_bytes = np.ascontiguousarray(pieces["data"]).view(f"S{width}").ravel()
    runs = Ragged(np.arange(len(pieces)), run_offsets(pieces["key"], piece_bytes))
    runs_by_key = Ragged(
        np.arange(len(runs)), run_offsets(pieces["key"][runs.offsets[:-1]])
    )
    multi_run_keys = runs_by_key.take(np.flatnonzero(runs_by_key.lengths > 1))
    buckets = Ragged(
        np.arange(len(multi_run_keys.values)) * width, multi_run_keys.offsets
    )
    equal_runs = sort_suffixes(
        pieces["data"][runs.offsets[multi_run_keys.values]].ravel(), buckets, width
    )
    single_run_groups = runs.take(
        np.flatnonzero(
            (runs_by_key.lengths == 1)[runs_by_key.owners] & (runs.lengths > 1)
        )
    )
    return Ragged.concat(
        [
            runs.take(multi_run_keys.values[equal_runs.values]).joined(
                equal_runs.offsets
            ),
            single_run_groups,
        ]
    )


def _merge_adjacent_removals(removals: np.ndarray) -> np.ndarray:
    """Sort removals by text and start, and merge contiguous ones with the same source and period."""
    removals = removals.take(
        np.lexsort([removals[name] for name, _ in reversed(_POSITION_FIELDS)])
    )
    gaps = (
        removals["start"]
        - np.cumulative_sum(removals["windows"], include_initial=True)[:-1]
    )
    runs = run_offsets(
        gaps, *(removals[name] for name in ("doc_id", "text_hash", "like", "period"))
    )
    merged = removals.take(runs[:-1])
    merged["windows"] = Ragged(removals, runs).sums(removals["windows"])
    return merged


def _build_removal_mask(
    removals: np.ndarray, text_offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a length-``size`` mask of removed windows, given the offset of each removal's text."""
    starts = text_offsets + removals["start"]
    source_starts = text_offsets + removals["like"]
    is_unconditional = removals["like"] < 0
    coverage = np.zeros(size, np.int32)
    np.add.at(coverage, starts[is_unconditional], 1)
    np.add.at(coverage, (starts + removals["windows"])[is_unconditional], -1)
    is_removed = np.cumsum(coverage, out=coverage) > 0
    conditional_offsets = np.cumulative_sum(
        removals["windows"] * ~is_unconditional, include_initial=True
    )
    # Iterate to a fixed point: a source window may itself be a copy, once per deduplication round.
    num_removed = -1
    while num_removed < (num_removed := np.count_nonzero(is_removed)):
        for chunk_start in range(0, conditional_offsets[-1], _WINDOWS_PER_STEP):
            window_indices = np.arange(
                chunk_start,
                min(chunk_start + _WINDOWS_PER_STEP, conditional_offsets[-1]),
            )
            removal_indices = (
                np.searchsorted(conditional_offsets, window_indices, "right") - 1
            )
            offsets = window_indices - conditional_offsets[removal_indices]
            is_source_removed = is_removed[
                source_starts[removal_indices]
                + offsets % removals["period"][removal_indices]
            ]
            is_removed[(starts[removal_indices] + offsets)[is_source_removed]] = True
    return is_removed
