"""Text quality rules based on tokenizer fertility, which differs between prose and junk text.

Public vocabularies are used to compute each text's characters per token, byte-fallback ratio and
token entropy. Typical values vary by language, so the accepted ranges (bands) are centered on the
corpus medians for each language and script, and clamped to fixed limits.
"""

from __future__ import annotations

import unicodedata
from base64 import b64decode
from collections.abc import Mapping, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    md5,
    percentile,
    size,
    struct,
    try_element_at,
    unhex,
    when,
)
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.tasks import Columns, with_text_measures
from tallyhouse.llm.words import (
    WordCache,
    TokenizedTexts,
    dictionary_encode_lines,
    value_counts_per_list,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import leaves_only_its_result, materialize
from tallyhouse.plans.sizing import broadcast_if_small

# Minimum accepted distance from the median for each metric, even in groups with no variance.
TOLERANCES = {
    "chars_per_token": 0.4,
    "chars_per_byte_token": 0.4,
    "fallback_share": 0.05,
    "token_entropy": 0.2,
}

Limits = Mapping[str, Sequence[tuple[float, float]]]

# Per-script (min, max) of each metric for prose, in TOLERANCES order. Suitable for vocabularies
# of 30,000 to 50,000 tokens. "other" is the default for unlisted scripts.
LIMITS: Limits = {
    script: bounds
    for scripts, bounds in {
        "latin none": ((0.9, 6.0), (1.2, 6.0), (0.0, 0.2), (0.4, 1.5)),
        "cyrillic": ((0.9, 5.0), (0.9, 5.0), (0.0, 0.2), (0.4, 1.5)),
        "arabic greek hebrew": ((0.6, 4.0), (0.7, 5.0), (0.0, 0.3), (0.4, 1.5)),
        "cjk devanagari hangul tamil": (
            (0.45, 4.0),
            (0.45, 4.0),
            (0.0, 0.6),
            (0.35, 1.5),
        ),
        "ethiopic": ((0.25, 0.6), (0.25, 0.6), (0.55, 1.0), (0.3, 1.5)),
        "other": ((0.2, 4.0), (0.2, 4.0), (0.0, 1.0), (0.3, 1.5)),
    }.items()
    for script in scripts.split()
}

# The published pre-tokenization pattern that byte-level vocabularies apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# The entropy of prose grows with its length up to about this many tokens, and then levels off.
_ENTROPY_PLATEAU = 512
# Maximum ratio between the two quartiles' distances from the median, in case junk skews one.
_MAX_ASYMMETRY = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, n_tokens long, "
    + ", ".join(f"{name} double" for name in TOLERANCES)
)


def measure(
    docs: DataFrame, piece_model: str | Path, byte_ranks: str | Path
) -> DataFrame:
    """Add word, symbol and repetition counts, the dominant ``script`` and the fertility metrics.

    ``piece_model`` is a SentencePiece model with byte fallback, and ``byte_ranks`` is a byte-level
    vocabulary in tiktoken format. All words are tokenized without truncation; whitespace is
    skipped. ``token_entropy`` is normalized by the maximum for a text of that length. All metrics
    are zero for null or empty texts. Exact duplicates have the same ``text_digest``.
    """
    models = Path(piece_model).read_bytes(), Path(byte_ranks).read_bytes()
    models_bc = docs.sparkSession.sparkContext.broadcast(models)
    docs = docs.withColumn("text_digest", unhex(md5("text")))
    return with_text_measures(
        docs,
        lambda texts: _get_metrics_calculator(*models_bc.value).measure(texts),
        _METRICS_SCHEMA,
    )


@leaves_only_its_result
def learn_bands(
    measured: DataFrame,
    spread: float = 4.0,
    prior_texts: float = 5.0,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Compute ``bands`` and a ``documents`` count for each script and each language within it.

    A band extends ``spread`` interquartile ranges from the median, clamped to the ``limits`` of its
    script. Rows with a null ``lang`` cover the whole script. Quartiles are exact, since rounding
    keeps the cardinality low.

    Small samples are unreliable, so each band is shrunk toward a broader prior with the weight of
    ``prior_texts`` texts: a language toward its script, and a script toward its limits.

    To keep junk from biasing the bands, texts are deduplicated, and those outside the limits or
    with more symbols than words are excluded. The interquartile range is also capped so that one
    outlying quartile cannot inflate it.
    """

    def estimate_band(name: str) -> Column:
        quartiles = percentile(F.round(name, 2), [0.25, 0.5, 0.75])
        min_gap = least(quartiles[1] - quartiles[0], quartiles[2] - quartiles[1])
        capped_iqr = least(quartiles[2] - quartiles[0], (1 + _MAX_ASYMMETRY) * min_gap)
        half_width = greatest(spread * capped_iqr, lit(TOLERANCES[name]))
        low = greatest(quartiles[1] - half_width, fixed_bands[name]["low"])
        high = least(quartiles[1] + half_width, fixed_bands[name]["high"])
        return struct(low.alias("low"), high.alias("high")).alias(name)

    def shrink_toward(prior: Column) -> Column:
        prior_weight = prior_texts / (col("documents") + prior_texts)

        def blend(name: str, side: str) -> Column:
            observed = col("bands")[name][side]
            return (observed + prior_weight * (prior[name][side] - observed)).alias(
                side
            )

        bands = (
            struct(blend(name, "low"), blend(name, "high")).alias(name)
            for name in TOLERANCES
        )
        return struct(*bands)

    fixed_bands = _fixed_bands(limits)
    group_bands = materialize(
        measured.where(
            (size(_out_of_band_metrics(fixed_bands)) == 0)
            & (col("n_symbols") <= col("n_words"))
        )
        .withColumn("lang", explode(array_distinct(array("lang", lit(None)))))
        .select("script", "lang", "text_digest", *TOLERANCES)
        .dropDuplicates(["script", "lang", "text_digest"])
        .groupBy("script", "lang")
        .agg(
            struct(*map(estimate_band, TOLERANCES)).alias("bands"),
            count("*").alias("documents"),
        )
    )
    scripts = group_bands.where(isnull("lang")).withColumn(
        "bands", shrink_toward(fixed_bands)
    )
    priors = broadcast_if_small(scripts.select("script", col("bands").alias("prior")))
    languages = group_bands.dropna(subset="lang").join(priors, "script")
    return scripts.union(
        languages.withColumn("bands", shrink_toward(col("prior"))).drop("prior")
    )


def evaluate_fertility(
    docs: DataFrame,
    piece_model: str | Path,
    byte_ranks: str | Path,
    bands: DataFrame | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, the metrics and a ``kept`` flag for each input row.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones.
    If ``bands`` is not given, it is learned from the remaining texts with ``learn_bands``.
    ``out_of_band`` lists the metrics outside the bands of the text's language, falling back to its
    script's bands and then to the script's ``limits``. Bounds are inclusive. Other input columns
    are dropped.
    """
    metrics = measure(
        docs.select("doc_id", "lang", "text"), piece_model, byte_ranks
    ).drop("text")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    measured = materialize(
        metrics.withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
    )
    if bands is None:
        bands = learn_bands(measured.where(~col("base_failed")), limits=limits)
    measured = measured.drop("text_digest")
    language_bands = bands.select("script", "lang", col("bands").alias("of_language"))
    script_bands = bands.where(isnull("lang")).select(
        "script", col("bands").alias("of_script")
    )
    joined = measured
    for lookup in (language_bands, script_bands):
        join_keys = lookup.columns[:-1]
        joined = skew_join(
            joined, lookup, join_keys, "left", spread_by=["doc_id"], probe=measured
        )
    out_of_band = _out_of_band_metrics(
        coalesce("of_language", "of_script", _fixed_bands(limits))
    )
    is_valid = ~col("base_failed") & (size(out_of_band) == 0)
    return joined.select(
        *measured.columns, out_of_band.alias("out_of_band"), is_valid.alias("kept")
    )


def _fixed_bands(limits: Limits) -> Column:
    """Return the limits for each row's ``script``, with the same schema as learned bands."""

    def to_band(name: str, bounds: tuple[float, float]) -> Column:
        low, high = (lit(float(bound)) for bound in bounds)
        return struct(low.alias("low"), high.alias("high")).alias(name)

    bands = {
        script: struct(*map(to_band, TOLERANCES, ranges))
        for script, ranges in limits.items()
    }
    bands_by_script = map_from_arrays(lit(list(bands)), array(*bands.values()))
    return coalesce(try_element_at(bands_by_script, col("script")), bands["other"])


def _out_of_band_metrics(bands: Column) -> Column:
    """Return the names of the metrics that fall outside their bands."""

    def name_if_outside(name: str) -> Column:
        return when(
            ~col(name).between(bands[name]["low"], bands[name]["high"]), lit(name)
        )

    return array_compact(array(*map(name_if_outside, TOLERANCES)))


class _MetricsCalculator:
    def __init__(self, piece_model: bytes, byte_ranks: bytes) -> None:
        sp_model = SentencePieceProcessor(model_proto=piece_model)
        lines = map(bytes.split, byte_ranks.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        bpe = tiktoken.Encoding(
            "", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._is_fallback = np.array(sp_model.is_byte(list(range(len(sp_model)))))
        self._pieces = WordCache(
            lambda words: Ragged.from_lists(sp_model.encode(words, num_threads=1))
        )
        self._byte_tokens = WordCache(
            lambda words: Ragged.from_lists(
                [bpe.encode_ordinary(f" {word}") for word in words]
            )
        )

    def measure(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts.of(texts)
        lines = dictionary_encode_lines(texts)
        n_chars = words.total(pc.utf8_length(words.vocabulary))
        tokens = self._pieces.encode(words)
        byte_tokens = self._byte_tokens.encode(words)
        n_tokens = np.maximum(tokens.lengths, 1)
        freqs = value_counts_per_list(tokens)
        entropy = (
            freqs.sums(freqs.values * np.log2(n_tokens[freqs.owners] / freqs.values))
            / n_tokens
        )
        return {
            "n_words": words.counts,
            "word_chars": n_chars,
            "n_symbols": words.total(
                pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
            ),
            "n_dup_lines": lines.lengths - value_counts_per_list(lines).lengths,
            "n_repeat_words": words.count_in_repeats(3),
            "script": _detect_dominant_scripts(words),
            "n_tokens": tokens.lengths,
            "chars_per_token": n_chars / n_tokens,
            "chars_per_byte_token": n_chars / np.maximum(byte_tokens.lengths, 1),
            "fallback_share": tokens.sums(self._is_fallback.take(tokens.values))
            / n_tokens,
            "token_entropy": entropy / np.log2(np.clip(n_tokens, 2, _ENTROPY_PLATEAU)),
        }


@lru_cache(maxsize=1)
def _get_metrics_calculator(
    piece_model: bytes, byte_ranks: bytes
) -> _MetricsCalculator:
    return _MetricsCalculator(piece_model, byte_ranks)


def _detect_dominant_scripts(words: TokenizedTexts) -> pa.Array:
    """Return each text's most common script, from the Unicode name of each word's first letter."""
    initials = pc.utf8_slice_codeunits(words.vocabulary, 0, 1).dictionary_encode()
    scripts = [
        (
            unicodedata.name(initial, "other").split()[0].lower()
            if initial.isalpha()
            else None
        )
        for initial in initials.dictionary.to_pylist()
    ]
    names = ["none", *sorted(set(filter(None, scripts)))]
    script_ids = np.array(
        [names.index(script) if script else -1 for script in scripts], np.int32
    )
    script_ids = script_ids.take(initials.indices.to_numpy())
    word_counts = [
        words.total(script_ids == script_id) for script_id in range(len(names))
    ]
    return pa.array(names).take(np.argmax(word_counts, axis=0))
