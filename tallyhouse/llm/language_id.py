"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams are extracted per word, after lowercasing and padding with a space on each side. A batch
factors into two sparse matrices (text x word, word x n-gram), so each distinct word is scored once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.llm.ragged import Ragged, utf8_bytes
from tallyhouse.llm.tasks import (
    Columns,
    map_batches,
    split_text_batches,
    with_text_measures,
)
from tallyhouse.llm.words import TokenizedTexts, mix64

UNDETERMINED = "und"
MAX_MODEL_BYTES = 128 << 20

_CELL_DTYPE = np.dtype(np.float32)
# Minimum hash width. Fewer bits give too few buckets to distinguish languages.
_MIN_BITS = 8
_MAX_LANGUAGES_PER_TASK = 32


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``max_order`` into ``2**bits`` buckets."""

    max_order: int = 4
    bits: int = 17

    def buckets(self, words: pa.Array) -> Iterator[Ragged]:
        """Yield the bucket indices of each word's n-grams, one ragged array per n-gram order."""
        padded = pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
        utf32 = utf8_bytes(padded).values.tobytes().decode().encode("utf-32-le")
        code_points = Ragged.of(
            np.frombuffer(utf32, "<u4"), pc.utf8_length(padded).to_numpy()
        )
        remaining = code_points.lengths[code_points.owners] - code_points.places
        hashes = np.zeros(len(remaining), np.uint64)
        for offset in range(self.max_order):
            hashes = mix64(hashes + np.roll(code_points.values, -offset))
            bucket_ids = (hashes[remaining > offset] >> 64 - self.bits).view(np.int64)
            yield Ragged.of(bucket_ids, np.maximum(code_points.lengths - offset, 0))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the n-grams in each bucket across all texts."""
        words = TokenizedTexts.of(texts)
        word_freqs = np.bincount(words.numbers.values, minlength=len(words.vocabulary))
        return sum(
            np.bincount(
                ngrams.values, np.repeat(word_freqs, ngrams.lengths), 1 << self.bits
            )
            for ngrams in self.buckets(words.vocabulary)
        ).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with log priors and a (language x bucket) log-probability matrix."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language for each text and its posterior probability."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = TokenizedTexts.of(texts)
        # Likelihoods are relative to a baseline that is uniform over buckets. The baseline acts as
        # an extra class, so a text that resembles no known language gets a low score.
        ngrams_by_order = list(self.hasher.buckets(words.vocabulary))
        baseline = sum(ng.lengths for ng in ngrams_by_order) * -np.log(
            1 << self.hasher.bits
        )
        word_scores = (
            sum(ng.sums(row.take(ng.values)) for ng in ngrams_by_order) - baseline
            for row in self.log_probabilities
        )
        # Each character appears in n-grams of every order, so divide to avoid overcounting it.
        log_ratios = (
            np.array([words.total(row) for row in word_scores]) / self.hasher.max_order
        )
        logits = log_ratios + self.log_priors[:, None]
        posterior = np.exp(
            logits.max(axis=0) - np.logaddexp.reduce(logits, axis=0, initial=0.0)
        )
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        label_idx = np.where(has_letter, logits.argmax(axis=0), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED])
        return {"lang_pred": labels.take(label_idx), "score": posterior * has_letter}


def train(
    docs: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.01,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Train on all documents with a non-null ``lang``. Rows are not deduplicated.

    ``smoothing`` is the fraction of probability mass spread uniformly over all buckets.

    The broadcast matrix is capped at ``max_model_bytes``; the driver collects up to twice that. The
    default fits 256 languages at the default hasher's full bucket count, which halves each time the
    number of languages doubles. Raises ``ValueError`` if the budget is below 1 KiB per language.
    """
    labelled = docs.select("lang", "text").where(col("lang").isNotNull())
    max_cells = min(max_model_bytes // _CELL_DTYPE.itemsize, 1 << 31)
    n_docs = dict(
        labelled.groupBy("lang").count().limit((max_cells >> _MIN_BITS) + 1).collect()
    )
    if len(n_docs) << _MIN_BITS > max_cells:
        raise ValueError(
            f"max_model_bytes cannot hold more than {len(n_docs) - 1} languages"
        )
    lang_to_row = {language: row for row, language in enumerate(sorted(n_docs))}
    bits = min(hasher.bits, (max_cells // max(len(n_docs), 1)).bit_length() - 1)
    hasher = replace(hasher, bits=bits)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        ngram_counts = defaultdict(int)
        for batch in split_text_batches(batches):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                ngram_counts[lang_to_row[language.as_py()]] += hasher.count(texts)
                if len(ngram_counts) > _MAX_LANGUAGES_PER_TASK:
                    yield to_sparse_cells(*ngram_counts.popitem())
        yield from (to_sparse_cells(*item) for item in ngram_counts.items())

    def to_sparse_cells(row: int, counts: np.ndarray) -> Columns:
        return {
            "cell": (row << bits) + np.flatnonzero(counts),
            "grams": counts[counts > 0],
        }

    partial_counts = map_batches(labelled, count_partition, "cell int, grams long")
    cells = (
        partial_counts.groupBy("cell")
        .agg(F.sum("grams").cast("float").alias("grams"))
        .toArrow()
    )
    matrix = np.zeros((len(lang_to_row), 1 << bits), _CELL_DTYPE)
    matrix.flat[cells["cell"].to_numpy()] = cells["grams"].to_numpy()
    for row in matrix:
        row[:] = np.log(
            (1 - smoothing) * row / max(row.sum(dtype=float), 1) + smoothing / len(row)
        )
    priors = np.array(
        [n_docs[language] / sum(n_docs.values()) for language in lang_to_row]
    )
    return LanguageModel(list(lang_to_row), np.log(priors), matrix, hasher)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``. Texts are never truncated.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no
    training data. Ties go to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_text_measures(
        docs, lambda texts: broadcast_model.value.predict(texts), schema
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents in ``languages`` (default: any) scoring at least ``min_score``, unmodified."""
    predictions = identify(docs.select("text", struct("*").alias("doc")), model)
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.where(is_allowed & (col("score") >= min_score)).select("doc.*")
