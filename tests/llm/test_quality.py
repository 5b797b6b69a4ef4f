"""Tests for the quality classifier and tokenizer fertility rules. All noisy text is synthetic."""

import math
import random
from base64 import b64encode
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, explode, lit, sequence
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import fertility, jobs, quality_classifier
from tallyhouse.llm.corpus import read, vocabulary_file
from tallyhouse.llm.quality_classifier import FourierFeatures, fit_isotonic_curve
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text
from tests.support import collect_multiset, create_df, rows

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def vocabularies():
    return vocabulary_file(jobs.PIECE_VOCABULARY), vocabulary_file(jobs.BYTE_VOCABULARY)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)[:, :-1]
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    positives = np.array([0, 2, 1, 0, 1])
    counts = np.array([1, 2, 2, 2, 1])
    scores, positive_rates = fit_isotonic_curve(np.arange(5.0), positives, counts)
    assert (scores.tolist(), positive_rates.tolist()) == ([0, 2, 4], [0, 0.5, 1])


def test_document_statistics_match_reference():
    def compute_statistics(text):
        words = text.split()
        lines = [line for line in text.split("\n") if line.split()]
        n_bytes = len("".join(words).encode()) or 1
        n_words = len(words) or 1
        *_, repeated_lines, repeated_words = brute_force.word_counts(text)
        char_classes = [
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            "0123456789",
            ".,;:",
            "!?",
            "#$%&*+/<=>@\\^_|~[]{}",
        ]
        ratios = [
            *(sum(map(text.count, chars)) / n_bytes for chars in char_classes),
            sum(not any(map(str.isalpha, word)) for word in words) / n_words,
            sum(word[0].isupper() for word in words) / n_words,
            sum(word[-1] in ".?" for word in words) / n_words,
            sum(word.isalpha() and len(word) <= 3 for word in words) / n_words,
            sum(len(word) >= 20 for word in words) / n_words,
            len(set(words)) / n_words,
            sum(n * (n - 1) for n in Counter(words).values()) / n_words**2,
            repeated_words / n_words,
            repeated_lines / (len(lines) or 1),
        ]
        lengths = [len(words), n_bytes / n_words, n_words / (len(lines) or 1)]
        return [*map(math.log1p, lengths), *map(math.sqrt, ratios)]

    rng, fragments = random.Random(4), [*"aÉZ7.?!#   \n", "the end ", "x" * 20]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(120)] + [
        generate_text(1)
    ]
    actual = quality_classifier.document_statistics(pa.array(texts))
    assert actual == pytest.approx(np.array([*map(compute_statistics, texts)]))


def test_distributed_ridge_fit_matches_closed_form_solution(spark):
    texts = [
        generate_text(n, 20 + n).upper() if n % 3 else generate_text(n, 20 + n)
        for n in range(60)
    ]
    targets = [int(n % 3 == 0) for n in range(60)]
    docs = documents(spark, list(enumerate(texts)))
    labels = create_df(spark, LABELS_SCHEMA, *enumerate(targets))
    model = quality_classifier.train(docs, labels, feature_count=30, ridge=0.5)
    z = model.features(quality_classifier.document_statistics(pa.array(texts)))
    assert model.weights == pytest.approx(
        np.linalg.solve(z.T @ z + 0.5 * np.eye(31), z.T @ targets)
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_dir):
    scored = jobs.quality_scores(spark, sample_dir).join(
        read(spark, sample_dir, "labels"), "doc_id"
    )
    mse_exprs = (
        avg((col(name) - col("quality")) ** 2) for name in ("predicted", "score")
    )
    error_rate, brier_score = scored.where("held_out").agg(*mse_exprs).first()
    assert error_rate < 0.03 and brier_score < 0.02


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark, odd_rows):
    docs = documents(spark, odd_rows)
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        (1, 0),
        (4, 1),
        (6, 1),
        (6, 0),
        (8, None),
        (9, 0),
        (None, 1),
    )
    scored = quality_classifier.score(
        docs, quality_classifier.train(docs, labels, 30)
    ).collect()
    assert collect_multiset([row[:2] for row in scored]) == collect_multiset(odd_rows)
    score_by_text = {row.text or "": row.score for row in scored}
    for row in scored:
        assert 0 <= row.score <= 1 and row.score == pytest.approx(
            score_by_text[row.text or ""]
        )


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, generate_text(1)), (2, None)])
    model = quality_classifier.train(docs, create_df(spark, LABELS_SCHEMA), 30)
    assert rows(quality_classifier.score(docs, model).select("score")) == [
        (0.5,),
        (0.5,),
    ]


def test_fertility_metrics_match_full_text_tokenization(spark, vocabularies):
    text = "Plain words, 𓂀 rare signs and plain words"
    tokenizer = SentencePieceProcessor(model_file=str(vocabularies[0]))
    ids = tokenizer.encode(text)
    frequencies = np.unique_counts(ids).counts / len(ids)
    metrics = fertility.measure(documents(spark, [(1, text)]), *vocabularies).first()
    assert metrics.chars_per_token == len(text.replace(" ", "")) / len(ids)
    assert metrics.fallback_share == np.mean(tokenizer.is_byte(ids)) > 0
    assert metrics.token_entropy == pytest.approx(
        -frequencies @ np.log2(frequencies) / np.log2(len(ids))
    )


def test_bands_are_per_language_with_script_fallback(spark, vocabularies):
    rng = random.Random(1)
    clean_rows = [
        (language, generate_text(n, 200, language))
        for language in ("en", "ru")
        for n in range(25)
    ]
    encoded = " ".join(f"x{b64encode(rng.randbytes(9)).decode()}" for _ in range(200))
    garbled = generate_text(1, 200).replace("a", "a𓂀")
    ethiopic = " ".join(f"ሀ{n}" for n in range(200))
    edge_cases = [
        ("en", encoded),
        (None, garbled),
        ("rare", generate_text(77, 200, "ru")),
        (None, ethiopic),
    ]
    docs = create_df(
        spark,
        "doc_id long, lang string, text string",
        *((n, *doc) for n, doc in enumerate(edge_cases + clean_rows)),
    )
    result = (
        fertility.evaluate_fertility(docs, *vocabularies).orderBy("doc_id").collect()
    )
    assert [row.kept for row in result] == [False, False, True, False] + [True] * 50
    assert (
        "chars_per_token" in result[0].out_of_band
        and "fallback_share" in result[1].out_of_band
    )
    assert [row.script for row in result[1:4]] == ["latin", "cyrillic", "ethiopic"]


@pytest.mark.parametrize(
    ("noise", "variants"),
    [("q7z", 1), ("q7z4j", 20), ("𓂀", 20), ("#%&", 20)],
    ids=["exact_copies", "different_texts", "beyond_the_limits", "symbols"],
)
def test_noise_in_one_third_of_rows_does_not_widen_bands(
    spark, vocabularies, noise, variants
):
    # Build synthetic noisy text by appending the same noise to each word.
    noisy_texts = [
        generate_text(n % variants, 200).replace(" ", f"{noise} ") for n in range(20)
    ]
    texts = noisy_texts + [generate_text(n, 200) for n in range(100, 140)]
    docs = documents(spark, list(enumerate(texts))).withColumn("lang", lit("en"))
    result = (
        fertility.evaluate_fertility(docs, *vocabularies).orderBy("doc_id").collect()
    )
    assert not any(row.base_failed for row in result)
    assert [row.kept for row in result] == [False] * 20 + [True] * 40


def test_high_variance_group_bands_are_clamped_to_script_limits(spark, vocabularies):
    texts = [f"{generate_text(n, 200)} {'information ' * 8 * n}" for n in range(30)]
    metrics = fertility.measure(documents(spark, list(enumerate(texts))), *vocabularies)
    assert tuple(fertility.learn_bands(metrics).first().bands.chars_per_token) == (
        0.9,
        6.0,
    )


def test_bands_narrow_smoothly_as_script_sample_size_grows(spark):
    metric_columns = dict(
        zip(fertility.TOLERANCES, map(lit, (2.0, 2.0, 0.1, 0.9)), strict=True)
    )
    samples = spark.range(1, 41).select(
        col("id").cast("string").alias("script"),
        explode(sequence(lit(1), "id")).alias("text_digest"),
    )
    base_columns = {
        "lang": lit(None).cast("string"),
        "n_symbols": lit(0),
        "n_words": lit(99),
    }
    bands = fertility.learn_bands(
        samples.withColumns(metric_columns | base_columns)
    ).orderBy("documents")
    steps = -np.diff(
        [4.0] + [row.bands.chars_per_token.high for row in bands.collect()]
    )
    assert (steps > 0).all() and (np.diff(steps) < 0).all() and steps[18:].max() < 0.02


def test_filter_decisions_match_quartile_reference(spark, vocabularies):
    def compute_band(group, metric, prior):
        low, high = limits[metric]
        if not group:
            return prior
        q1, median, q3 = np.percentile(
            [round(row[metric], 2) for row in group], [25, 50, 75]
        )
        spread = min(q3 - q1, 4 * (median - q1), 4 * (q3 - median))
        margin = max(4 * spread, fertility.TOLERANCES[metric])
        group_band = np.array([max(median - margin, low), min(median + margin, high)])
        return (len(group) * group_band + 5 * np.array(prior)) / (len(group) + 5)

    def is_within(row, bands):
        return all(
            bands[metric][0] <= row[metric] <= bands[metric][1] for metric in limits
        )

    limits = dict(zip(fertility.TOLERANCES, fertility.LIMITS["latin"], strict=True))
    texts = [
        (lang, generate_text(n, 200, lang))
        for n, lang in enumerate(["en"] * 30 + ["de"] * 4)
    ]
    texts += [("en", generate_text(1, 200))] * 9 + [("en", "too short")]
    noisy_texts = [
        generate_text(n, 150) + "".join(f" q{i}z" for i in range(n))
        for n in (9, 40, 300)
    ]
    texts += [(lang, text) for lang in ("en", "de", None) for text in noisy_texts]
    input_rows = ((n, *doc) for n, doc in enumerate(texts))
    docs = create_df(spark, "doc_id long, lang string, text string", *input_rows)
    result = (
        fertility.evaluate_fertility(docs, *vocabularies).orderBy("doc_id").collect()
    )
    valid_rows = {
        texts[r.doc_id]: r for r in result if not r.base_failed and is_within(r, limits)
    }
    script_rows = list({text: row for (_, text), row in valid_rows.items()}.values())
    for row in result:
        language_rows = [
            r for r in valid_rows.values() if row.lang and r.lang == row.lang
        ]
        bands = {
            metric: compute_band(
                language_rows, metric, compute_band(script_rows, metric, limits[metric])
            )
            for metric in limits
        }
        assert row.kept == (not row.base_failed and is_within(row, bands))
    assert {(row.base_failed, row.kept) for row in result} == {(0, 0), (0, 1), (1, 0)}


def test_rare_scripts_fall_back_to_fixed_limits(spark, vocabularies):
    # Use synthetic words in a listed and an unlisted script, plus synthetic noisy text.
    def transliterate_sample(first_letter):
        return generate_text(1, 200).translate(
            {ord("a") + n: ord(first_letter) + n for n in range(26)}
        )

    clean_texts = [
        generate_text(1, 200),
        generate_text(1, 200, "ru"),
        transliterate_sample("ሀ"),
        transliterate_sample("ა"),
    ]
    noisy_texts = [
        generate_text(2, 200, "ru").replace("о", "о𓂀"),
        " ".join("ა" * n for n in range(1, 100)),
    ]
    docs = documents(spark, list(enumerate(clean_texts + noisy_texts)))
    result = (
        fertility.evaluate_fertility(docs, *vocabularies).orderBy("doc_id").collect()
    )
    assert [row.kept for row in result] == [True] * 4 + [False] * 2
    assert (
        "fallback_share" in result[4].out_of_band
        and "token_entropy" in result[5].out_of_band
    )


def test_edge_case_word_counts_match_brute_force(spark, vocabularies, odd_rows):
    rng = random.Random(3)
    fragments = ["a", "b", "é#", " ", " ", "\n", "\r\n", "\xa0", "<>"]
    docs = odd_rows + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(20 * len(odd_rows))
    ]
    expected = []
    for doc_id, text in docs:
        n_words, *_, n_repeats = counts = brute_force.word_counts(text)
        expected.append((doc_id, *counts, n_words < 50 or 2 * n_repeats > n_words))
    result = fertility.evaluate_fertility(documents(spark, docs), *vocabularies)
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    assert collect_multiset(result.select("doc_id", *columns)) == collect_multiset(
        expected
    )
    assert result.where("kept AND base_failed").isEmpty()
