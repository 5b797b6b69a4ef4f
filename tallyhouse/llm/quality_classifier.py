"""Quality scores from kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size
linear model. The normal equations are aggregated per partition, so training uses every labelled
document and only a few small matrices leave the executors.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod, stddev_pop

from tallyhouse.llm.ragged import utf8_bytes
from tallyhouse.llm.tasks import Columns, map_batches, with_text_measures
from tallyhouse.llm.words import (
    TokenizedTexts,
    dictionary_encode_lines,
    value_counts_per_list,
)
from tallyhouse.plans.checkpoints import ScratchSpace

# Character-ratio features: uppercase, digits, punctuation, exclamation/question marks, symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+/<=>@\\^_|~[]{}",
)
# Word-ratio features: non-alphabetic, capitalized, sentence-ending, short, long.
_WORD_PATTERNS = (r"^\PL+$", r"^\p{Lu}", r"[.?]$", r"^\pL{1,3}$", r"^.{20}")
_NUM_FOLDS = 4
# Bin width for calibrating the ridge scores, which mostly lie between 0 and 1.
_SCORE_STEP = 0.005


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of statistics per text: lengths, character and word ratios, repetition."""
    words = TokenizedTexts.of(texts)
    lines = dictionary_encode_lines(texts)
    vocab_bytes = utf8_bytes(words.vocabulary)
    word_freqs = value_counts_per_list(words.numbers)
    byte_count = np.maximum(words.total(vocab_bytes.lengths), 1)
    word_count = np.maximum(words.counts, 1)
    line_count = np.maximum(lines.lengths, 1)

    def compute_char_ratio(characters: str) -> np.ndarray:
        is_member = np.isin(np.arange(256), list(characters.encode()))
        return words.total(vocab_bytes.sums(is_member[vocab_bytes.values])) / byte_count

    def compute_word_ratio(pattern: str) -> np.ndarray:
        return (
            words.total(pc.match_substring_regex(words.vocabulary, pattern))
            / word_count
        )

    ratios = [
        *map(compute_char_ratio, _CHARACTER_CLASSES),
        *map(compute_word_ratio, _WORD_PATTERNS),
        word_freqs.lengths / word_count,
        word_freqs.sums(word_freqs.values * (word_freqs.values - 1)) / word_count**2,
        words.count_in_repeats(3) / word_count,
        (lines.lengths - value_counts_per_list(lines).lengths) / line_count,
    ]
    lengths = [words.counts, byte_count / word_count, word_count / line_count]
    return np.column_stack([*np.log1p(lengths), *np.sqrt(ratios)])


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features approximating a Gaussian kernel, plus a trailing intercept column."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample features for the kernel ``exp(-|(x - y) / length_scales|**2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        features = np.cos(stats @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and an isotonic calibration from ``ridge_scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's probability of being high quality and its uncalibrated ridge score."""
        raw = self.features(document_statistics(texts)) @ self.weights
        return {
            "score": np.interp(raw, self.ridge_scores, self.probabilities),
            "ridge_score": raw,
        }


def train(
    docs: DataFrame,
    labels: DataFrame,
    feature_count: int = 256,
    bandwidth: float = 1.5,
    ridge: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents that have a ``quality`` label (0 or 1) in ``labels``.

    Null ids and null labels are ignored, multiple labels for an id are averaged, and documents are
    not deduplicated. With no labels, every score is 0.5. The kernel length scale is ``bandwidth``
    times the typical distance of the standardized statistics from their mean. Calibration uses
    out-of-fold scores; folds are assigned by text hash so duplicates cannot leak across them.
    """
    targets = labels.groupBy("doc_id").agg(avg("quality").alias("target")).dropna()
    stats = with_text_measures(
        docs.select("doc_id", "text"), _compute_statistics_column, "x array<double>"
    )
    with_fold = stats.select(
        "doc_id", "x", pmod(F.hash("text"), lit(_NUM_FOLDS)).alias("fold")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.save(with_fold.join(targets, "doc_id").drop("doc_id"))
        stddevs = _compute_stddevs(examples)
        length_scales = stddevs * bandwidth * np.sqrt(len(stddevs))
        features = FourierFeatures.draw(length_scales, feature_count, seed)
        equations = _normal_equations(examples, features)
        total = equations.sum(axis=0)
        weights_by_fold = np.array(
            [_solve_ridge(total - fold, ridge) for fold in equations]
        )
        curve = fit_isotonic_curve(
            *_score_histogram(examples, features, weights_by_fold)
        )
    return QualityModel(features, _solve_ridge(total, ridge), *curve)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a calibrated ``score`` in [0, 1] and the raw ``ridge_score``, which can break ties.

    Both depend only on the text, which is never truncated. Null text is scored as an empty string.
    """
    return with_text_measures(docs, model.predict, "score double, ridge_score double")


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) and return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positive_sums, sizes = np.transpose(pools or [[0.0, 0.5, 1.0]])
    return score_sums / sizes, np.clip(positive_sums / sizes, 0, 1)


def _compute_statistics_column(texts: pa.Array) -> Columns:
    return {"x": list(document_statistics(texts))}


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def _compute_stddevs(examples: DataFrame) -> np.ndarray:
    """Compute the standard deviation of each statistic, clamped to a positive minimum."""
    n_stats = document_statistics(pa.array([""])).shape[1]
    stddevs = examples.agg(
        *(stddev_pop(col("x")[index]) for index in range(n_stats))
    ).first()
    return np.array([max(stddev or 0, 0.05) for stddev in stddevs])


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the augmented matrix ``[Z'Z | Z'y]`` for each fold."""
    shape = (_NUM_FOLDS, len(features.phases) + 1, len(features.phases) + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack([features(_as_matrix(batch)), batch["target"]])
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        nonzero_idx = np.flatnonzero(sums)
        yield {"cell": nonzero_idx, "part": sums.flat[nonzero_idx]}

    partial_sums = map_batches(examples, sum_partition, "cell long, part double")
    cells = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    equations = np.zeros(shape)
    equations.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return equations


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _score_histogram(
    examples: DataFrame, features: FourierFeatures, weights_by_fold: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin the out-of-fold scores and return each bin's score, positive count and total count."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            raw = np.vecdot(
                features(_as_matrix(batch)), weights_by_fold[batch["fold"].to_numpy()]
            )
            yield {
                "step": np.rint(np.clip(raw, -1, 2) / _SCORE_STEP),
                "target": batch["target"],
            }

    scored = map_batches(examples, score_partition, "step double, target double")
    histogram = (
        scored.groupBy("step")
        .agg(F.sum("target"), count("*"))
        .toArrow()
        .sort_by("step")
    )
    bins, positives, counts = (column.to_numpy() for column in histogram.columns)
    return bins * _SCORE_STEP, positives, counts
