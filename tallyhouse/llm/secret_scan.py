"""Detect credentials in text: broad regexes find candidates and a random forest classifies them.

Patterns alone cannot distinguish a key from a checksum, a placeholder or a long identifier, so the
classifier is trained on manually labelled findings. Its features are a candidate's length, entropy,
character-class transitions, dictionary word coverage, path and surrounding words.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import STORE_LENGTH, Automaton
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import row_key, temp_column_name, with_findings
from tallyhouse.llm.expressions import replace_spans
from tallyhouse.llm.ragged import utf8_bytes
from tallyhouse.llm.secret_patterns import PREFILTER_PATTERN, find_candidate_spans
from tallyhouse.llm.tasks import Columns, map_batches, ship_package, split_text_batches
from tallyhouse.llm.words import value_counts_per_list
from tallyhouse.operators.groups import with_global_row_number
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import (
    ScratchSpace,
    leaves_only_its_result,
    materialize,
    get_checkpoint_dir,
)
from tallyhouse.sources.files import TemporaryFolder

_CONTEXT_CHARACTERS = 48
_FEATURE_INPUT_COLUMNS = ("path", "before", "value", "after")
_CANDIDATES_SCHEMA = (
    "row_key binary, doc_id long, path string, kind string, start int, end int, "
    "before string, value string, after string"
)

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CHARACTER_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_PATH_SLOTS = 32
_BEFORE_SLOTS = 96
_AFTER_SLOTS = 32
_NEIGHBOURS = 2
_TRAINING_PARTITIONS = 8


@dataclass(frozen=True)
class SecretModel:
    """A trained ``forest`` (None if there were no labels) and the ``dictionary`` for features."""

    forest: RandomForestClassificationModel | None
    dictionary: frozenset[str]


def read_dictionary(tokenizer_file: str | Path, min_letters: int = 4) -> frozenset[str]:
    """Read the whole words from a public tokenizer vocabulary that uses an end-of-word suffix."""
    model = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))["model"]
    word_pattern = re.compile(
        f"([a-z]{{{min_letters},}}){re.escape(model['end_of_word_suffix'] or '')}"
    )
    return frozenset(
        match[1] for match in map(word_pattern.fullmatch, model["vocab"]) if match
    )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate, ready for labelling. ``path_col`` names the source path column.

    Each row has the ``value``, its ``kind``, its ``start`` and ``end`` in code points, and the
    context ``before`` and ``after`` it. See ``find_candidate_spans`` for the matching rules.
    """
    path = col(path_col).cast("string").alias("path")
    texts_df = docs.select(row_key(), col("doc_id").cast("long"), path, "text")
    return map_batches(texts_df, _scan_batches, _CANDIDATES_SCHEMA)


def train(
    findings: DataFrame,
    dictionary: frozenset[str],
    max_findings: int = 20_000,
    trees: int = 40,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Fit a random forest on candidates with a boolean ``is_secret`` label, ignoring null labels.

    Larger inputs are sampled by hash down to ``max_findings`` rows. Null texts count as empty.
    """
    labelled_df = findings.select(
        *_FEATURE_INPUT_COLUMNS, col("is_secret").cast("double").alias("label")
    )
    labelled_df = labelled_df.dropna(subset="label").withColumn(
        "draw", xxhash64(*_FEATURE_INPUT_COLUMNS)
    )
    count = labelled_df.count()
    if not count:
        return SecretModel(None, dictionary)
    downsampled_df = labelled_df.where(pmod("draw", lit(count)) < 2 * max_findings)
    with ScratchSpace(findings.sparkSession) as scratch:
        sample_df = scratch.save(
            downsampled_df.orderBy("draw", "label").limit(max_findings)
        )
        # Bootstrap sampling is per partition, so fix partitioning and order for reproducibility.
        training_df = sample_df.repartition(
            _TRAINING_PARTITIONS, "draw"
        ).sortWithinPartitions("draw")
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="0.2", seed=seed
        )
        forest = classifier.fit(_with_features(training_df, dictionary))
    return SecretModel(
        _strip_training_summary(forest, findings.sparkSession), dictionary
    )


def _strip_training_summary(
    forest: RandomForestClassificationModel, spark: SparkSession
) -> RandomForestClassificationModel:
    """Save and reload the model to drop its training summary.

    The summary references the Spark session, which cannot be serialized into tasks once an
    ``Observation`` has been used.
    """
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    try:
        forest.save(temp_dir.path)
        return RandomForestClassificationModel.load(temp_dir.path)
    finally:
        temp_dir.dispose()


def classify(candidates_df: DataFrame, model: SecretModel) -> DataFrame:
    """Add each candidate's ``probability`` of being a secret, or 1 if the model is untrained."""
    if model.forest is None:
        return candidates_df.withColumn("probability", lit(1.0))
    input_df = candidates_df.drop("probability").select(
        *_FEATURE_INPUT_COLUMNS, struct("*").alias("candidate")
    )
    predictions_df = model.forest.transform(_with_features(input_df, model.dictionary))
    probability = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
    return predictions_df.select("candidate.*", probability.alias("probability"))


@leaves_only_its_result
def evaluate(
    findings: DataFrame, dictionary: frozenset[str], by: str, folds: int = 5
) -> DataFrame:
    """Run grouped k-fold cross-validation to measure performance on unseen groups of findings.

    The non-null values of the ``by`` column are assigned round-robin to ``folds`` folds, and each
    fold is scored by a model trained on the others. Returns per-group counts of labelled
    ``findings``, actual ``secrets``, predicted secrets (``flagged``) and true positives
    (``caught``).
    """
    labelled_df = findings.dropna(subset=[by, "is_secret"])
    group_index_col = temp_column_name()
    groups_df = with_global_row_number(
        labelled_df.select(by).distinct(), [by], group_index_col
    )
    indexed_df = materialize(
        skew_join(labelled_df, groups_df, [by], spread_by=_FEATURE_INPUT_COLUMNS)
    )
    fold = col(group_index_col) % folds
    is_flagged = col("probability") >= 0.5
    fold_predictions = (
        classify(
            indexed_df.where(fold == test_fold),
            train(indexed_df.where(fold != test_fold), dictionary),
        )
        for test_fold in range(folds)
    )
    grouped = reduce(DataFrame.union, fold_predictions).groupBy(by)
    return grouped.agg(
        F.count("*").alias("findings"),
        count_if("is_secret").alias("secrets"),
        count_if(is_flagged).alias("flagged"),
        count_if(is_flagged & col("is_secret")).alias("caught"),
    )


def scan(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates``, the detected ``secrets``, and ``redacted_text`` with secrets masked.

    Each secret has a ``start``, ``end``, ``kind`` and ``probability``. The ``min_probability``
    threshold is inclusive, and a nested secret does not add a second mask. Texts are scanned in
    full. A null text stays null and has no candidates, and a null path is treated as empty.
    """
    finding = struct("start", "end", "kind", "probability")
    secret = when(col("probability") >= min_probability, finding)
    findings = materialize(
        classify(find_candidates(docs, path_col), model)
        # Rows with the same ID and text may have different paths. Keep the highest probability.
        .groupBy("row_key", "start", "end", "kind")
        .agg(F.max("probability").alias("probability"))
        .groupBy("row_key")
        .agg(F.count("*").alias("n_candidates"), collect_list(secret).alias("secrets"))
    )

    def build_mask(span: Column) -> Column:
        sort_fields = (
            span["start"].alias("start"),
            -span["end"],
            span["end"].alias("end"),
        )
        return struct(*sort_fields, lit("[SECRET]").alias("replacement"))

    masks = sort_array(transform("secrets", build_mask))  # Enclosing spans sort first.
    return (
        with_findings(docs, findings)
        .withColumn("n_candidates", coalesce("n_candidates", lit(0)))
        .withColumn("secrets", sort_array(coalesce("secrets", array())))
        .withColumn("redacted_text", replace_spans(col("text"), masks))
    )


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_text_batches(batches):
        batch = batch.filter(pc.match_substring_regex(batch["text"], PREFILTER_PATTERN))
        candidates = [
            (row_index, *candidate)
            for row_index, text in enumerate(batch["text"].to_pylist())
            for candidate in _extract_candidates(text)
        ]
        if candidates:
            row_indices, *columns = map(list, zip(*candidates, strict=True))
            names = ("kind", "start", "end", "before", "value", "after")
            doc_columns = {
                name: batch[name].take(row_indices)
                for name in ("row_key", "doc_id", "path")
            }
            yield doc_columns | dict(zip(names, columns, strict=True))


def _extract_candidates(text: str) -> Iterator[tuple]:
    for start, end, kind in find_candidate_spans(text):
        before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + _CONTEXT_CHARACTERS]
        yield kind, start, end, before, text[start:end], after


def _with_features(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    ship_package(findings.sparkSession)
    broadcast_dictionary = findings.sparkSession.sparkContext.broadcast(dictionary)

    @arrow_udf("array<double>")
    def extract_features(
        paths: pa.Array, before: pa.Array, values: pa.Array, after: pa.Array
    ) -> pa.Array:
        automaton = _build_word_automaton(broadcast_dictionary.value)
        feature_groups = [
            _character_features(values),
            [_dictionary_coverage(value, automaton) for value in values.to_pylist()],
            _bag_of_words(paths, slice(None), _PATH_SLOTS),
            _bag_of_words(before, slice(-_NEIGHBOURS, None), _BEFORE_SLOTS),
            _bag_of_words(after, slice(_NEIGHBOURS), _AFTER_SLOTS),
        ]
        return pa.array(list(np.column_stack(feature_groups)), pa.list_(pa.float64()))

    def null_to_empty(name: str) -> Column:
        return coalesce(name, lit(""))

    return findings.withColumn(
        "features",
        array_to_vector(extract_features(*map(null_to_empty, _FEATURE_INPUT_COLUMNS))),
    )


def _character_features(values: pa.Array) -> np.ndarray:
    """Compute each value's byte length, entropy and character-class transition frequencies."""
    class_by_byte = np.zeros(256, np.int64)
    num_classes = len(_CHARACTER_CLASSES) + 1
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_by_byte[list(characters.encode())] = class_id
    encoded = utf8_bytes(values)
    sizes = np.maximum(encoded.lengths, 1)
    byte_counts = value_counts_per_list(encoded)
    entropy = (
        byte_counts.sums(
            byte_counts.values * np.log2(sizes[byte_counts.owners] / byte_counts.values)
        )
        / sizes
    )
    class_ids = class_by_byte[encoded.values]
    next_indices = np.flatnonzero(encoded.places)
    transitions = np.zeros((len(values), num_classes * num_classes))
    transition_ids = class_ids[next_indices - 1] * num_classes + class_ids[next_indices]
    np.add.at(transitions, (encoded.owners[next_indices], transition_ids), 1)
    return np.column_stack([encoded.lengths, entropy, transitions / sizes[:, None]])


def _dictionary_coverage(value: str, automaton: Automaton) -> tuple[float, float, int]:
    """Return dictionary coverage of characters and of letters, and the longest match's length.

    Unlike transitions, these features are case-insensitive, so they generalize to unseen casing.
    """
    matches = list(automaton.iter(value.lower())) if len(automaton) else []
    num_covered = len(
        {index for end, length in matches for index in range(end - length, end)}
    )
    num_letters = sum(map(str.isalpha, value))
    max_length = max((length for _, length in matches), default=0)
    return (
        num_covered / max(len(value), 1),
        num_covered / max(num_letters, 1),
        max_length,
    )


def _bag_of_words(texts: pa.Array, word_slice: slice, num_features: int) -> np.ndarray:
    vectors = np.zeros((len(texts), num_features))
    for vector, text in zip(vectors, texts.to_pylist(), strict=True):
        vector[
            [
                crc32(word.lower().encode()) % num_features
                for word in _WORD.findall(text)[word_slice]
            ]
        ] = 1
    return vectors


@lru_cache(maxsize=1)
def _build_word_automaton(dictionary: frozenset[str]) -> Automaton:
    automaton = Automaton(STORE_LENGTH)
    for word in dictionary:
        automaton.add_word(word)
    automaton.make_automaton()
    return automaton
