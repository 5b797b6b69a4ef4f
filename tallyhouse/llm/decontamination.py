"""Detect benchmark passages in training documents using winnowing (Schleimer et al., 2003).

The fingerprint of a window of words is its k-gram with the lowest hash. Identical windows select
the same k-gram at the same offset, so joining on fingerprints finds every shared window, while
adjacent windows usually share a fingerprint. Each hit is then extended to the full window in its
document and verified against the benchmark's distinct passages, so hash collisions cannot cause
false positives. Items are joined last, so a preamble shared by thousands of them adds no cost.

The implementation uses only built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import row_key, with_findings
from tallyhouse.llm.expressions import let, sliding_reduce
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import ScratchSpace, materialize
from tallyhouse.plans.pruning import pruned_to
from tallyhouse.plans.sizing import estimate_size_bytes

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A k-gram's position is packed into the low bits of its hash, so ties go to the leftmost k-gram.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Enough for the fingerprints of about twenty million benchmark words.
_MAX_BROADCAST_BYTES = 32 << 20


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, gram_size: int = 5
) -> DataFrame:
    """Annotate each document with its overlap with the ``text`` of any item in ``benchmark``.

    A match is ``window_size`` consecutive words of an item, or all of a shorter item, ignoring
    ASCII case and punctuation. Adds the columns ``n_words``, ``item_ids`` (sorted), ``n_hit`` (the
    number of matched words) and ``passages`` (matched word ranges, zero-based and end-exclusive).

    Texts are searched in full. Null text on either side has no words. Duplicate items count once,
    and an item with a null ``item_id`` still matches words but is omitted from ``item_ids``.
    """
    texts = docs.select(row_key(), "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        windows = scratch.save(
            _build_benchmark_windows(benchmark, window_size, gram_size)
        )
        shared = scratch.save(
            _find_shared_fingerprints(texts, windows, gram_size, scratch)
        )
        candidates = pruned_to(texts, shared.select("row_key")).dropDuplicates(
            ["row_key"]
        )
        with_hits = candidates.join(_hits(shared, windows).hint("merge"), "row_key")
        extended_hits = scratch.save(
            with_hits.select("row_key", inline(_extend_hits(col("hits"))))
        )
        findings = materialize(_verify_hits(extended_hits, windows, scratch))
    defaults = {"n_hit": lit(0), "passages": array(), "item_ids": array()}
    with_word_counts = docs.withColumn("n_words", size(_words()).cast("long"))
    return with_findings(with_word_counts, findings).withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, gram_size: int = 5
) -> DataFrame:
    """Drop documents in which ``find_overlap`` finds a match and return the rest unchanged."""
    packed = docs.select("doc_id", "text", struct("*").alias("doc"))
    return (
        find_overlap(packed, benchmark, window_size, gram_size)
        .where(col("n_hit") == 0)
        .select("doc.*")
    )


def _words() -> Column:
    return regexp_extract_all(coalesce("text", lit("")), lit(_WORD_PATTERN), 0)


def _lowercase_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _hash_words(words: Column) -> Column:
    # Unicode lowercasing is much faster than lowercasing only A-Z, and can only add candidates.
    return transform(words, lambda word: xxhash64(lower(word)))


def _winnow(word_hashes: Column, span: int, gram_size: int) -> Column:
    """Return the minimum k-gram hash, packed with its position, per window of ``span`` words."""
    gram_size = min(gram_size, span)
    gram_hashes = sliding_reduce(word_hashes, gram_size, xxhash64)
    packed = transform(
        gram_hashes, lambda x, pos: x.bitwiseAND(~_POSITION_MASK).bitwiseOR(pos)
    )
    return sliding_reduce(packed, span - gram_size + 1, least)


def _fingerprint(min_hash: Column) -> Column:
    return shiftright(min_hash, _POSITION_BITS).alias("fingerprint")


def _unpack_position(min_hash: Column) -> Column:
    return min_hash.bitwiseAND(_POSITION_MASK).cast("int")


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    """Build each item's distinct windows, with the fingerprint's ``offset`` in the ``passage``.

    Short items are winnowed over a power-of-two ``span`` of their leading words, so documents need
    only a few sets of fingerprints regardless of the item lengths.
    """
    items = benchmark.select(col("item_id").cast("string"), _words().alias("words"))
    length = least(size("words"), lit(window_size))

    def build_span_windows(span: int, next_span: int) -> DataFrame:
        def extract_windows(words: Column) -> Column:
            def build_window(min_hash: Column, index: Column) -> Column:
                return struct(
                    _fingerprint(min_hash),
                    (_unpack_position(min_hash) - index).alias("offset"),
                    _lowercase_ascii(
                        concat_ws(" ", F.slice(words, index + 1, window_size))
                    ).alias("passage"),
                )

            count = greatest(size(words) - window_size + 1, lit(1))
            return transform(
                F.slice(_winnow(_hash_words(words), span, gram_size), 1, count),
                build_window,
            )

        return items.where(length.between(span, next_span - 1)).select(
            "item_id",
            lit(span).alias("span"),
            length.alias("length"),
            inline(let(col("words"), extract_windows)),
        )

    spans = [
        *(1 << power for power in range((window_size - 1).bit_length())),
        window_size,
    ]
    by_span = map(build_span_windows, spans, [*spans[1:], window_size + 1])
    return reduce(DataFrame.unionByName, by_span).distinct()


def _find_shared_fingerprints(
    texts: DataFrame, windows: DataFrame, gram_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``row_key`` and ``place`` of each ``fingerprint`` shared with the benchmark."""
    spans = [row.span for row in windows.select("span").distinct().collect()] or [
        gram_size
    ]
    benchmark_fingerprints = scratch.save(windows.select("fingerprint").distinct())
    if estimate_size_bytes(benchmark_fingerprints) <= _MAX_BROADCAST_BYTES:
        benchmark_fingerprints = broadcast(benchmark_fingerprints)

    def winnow_spans(word_hashes: Column) -> Column:
        return array_distinct(
            concat(*(_winnow(word_hashes, span, gram_size) for span in spans))
        )

    min_hash = col("minimum")
    min_hashes = texts.select(
        "row_key", explode(let(_hash_words(_words()), winnow_spans)).alias("minimum")
    )
    doc_fingerprints = min_hashes.select(
        "row_key", _fingerprint(min_hash), _unpack_position(min_hash).alias("place")
    )
    return doc_fingerprints.join(
        benchmark_fingerprints, "fingerprint", "left_semi"
    ).distinct()


def _hits(shared: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect ``hits`` per ``row_key``: the start and length of each candidate window match."""
    window_bounds = windows.select("fingerprint", "offset", "length").distinct()
    start = col("place") - col("offset")
    hit = struct(start.alias("start"), "length")
    pairs = skew_join(
        shared, window_bounds, ["fingerprint"], spread_by=["row_key", "place"]
    )
    return (
        pairs.where(start >= 0).groupBy("row_key").agg(collect_set(hit).alias("hits"))
    )


def _extend_hits(hits: Column) -> Column:
    """Add to each hit the document ``passage`` surrounding its fingerprint."""

    def add_passages(words: Column) -> Column:
        def with_passage(hit: Column) -> Column:
            hit_words = F.slice(words, hit["start"] + 1, hit["length"])
            return hit.withField("passage", _lowercase_ascii(concat_ws(" ", hit_words)))

        return transform(hits, with_passage)

    return let(_words(), add_passages)


def _verify_hits(
    extended_hits: DataFrame, windows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Keep hits whose passage occurs in the benchmark and summarize them per ``row_key``.

    Passages that occur in the same set of items share a ``holders`` value, a 128-bit digest of that
    set. A document is therefore joined to the items of a shared preamble once, not once per window.
    """
    passage_keys = ["passage", "length"]
    digest = struct(*(bit_xor(xxhash64(lit(seed), "item_id")) for seed in range(2)))
    passage_lookup = scratch.save(
        windows.groupBy(*passage_keys).agg(digest.alias("holders"))
    )
    with_digests = skew_join(
        windows, passage_lookup, passage_keys, spread_by=["item_id"]
    )
    items = with_digests.select("holders", "item_id").distinct()
    verified = scratch.save(
        skew_join(
            extended_hits, passage_lookup, passage_keys, spread_by=["row_key", "start"]
        )
        .groupBy("row_key")
        .agg(
            collect_list(struct("start", "length")).alias("matches"),
            collect_set("holders").alias("holders"),
        )
    )
    matched_digests = verified.select("row_key", explode("holders").alias("holders"))
    matched_items = (
        skew_join(matched_digests, items, ["holders"], spread_by=["row_key"])
        .groupBy("row_key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    summary = inline(array(let(col("matches"), _summarize_matches)))
    return verified.select("row_key", summary).join(matched_items, "row_key")


def _summarize_matches(matches: Column) -> Column:
    def get_positions(match: Column) -> Column:
        return sequence(match["start"], match["start"] + match["length"] - 1)

    def build_summary(positions: Column) -> Column:
        n_hit = size(positions).cast("long").alias("n_hit")
        return struct(n_hit, _merge_into_passages(positions).alias("passages"))

    return let(
        sort_array(array_distinct(flatten(transform(matches, get_positions)))),
        build_summary,
    )


def _merge_into_passages(positions: Column) -> Column:
    def build_passage(start: Column, last: Column) -> Column:
        return struct(start.alias("start"), (last + 1).alias("end"))

    run_starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(run_starts, run_ends, build_passage)
