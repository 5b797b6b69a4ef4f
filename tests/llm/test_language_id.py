"""Tests for Naive Bayes language identification: reference results and held-out accuracy."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm import jobs, language_id
from tallyhouse.llm.corpus import read
from tallyhouse.llm.words import GOLDEN_RATIO_64
from tests.llm.brute_force import windows
from tests.llm.samples import SYLLABLES, documents, generate_text
from tests.support import collect_multiset, create_df, rows

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (language, generate_text(n, 80, language))
        for language in SYLLABLES
        for n in range(30)
    ]
    return language_id.train(
        create_df(spark, LABELLED_SCHEMA, *texts, (None, "unlabelled"), ("en", None))
    )


def test_bucket_counts_match_within_word_ngram_counts():
    words = [" aéa ", " aéa ", " 漢 "]
    ngrams = [
        ngram for word in words for n in (1, 2, 3, 4) for ngram in windows(word, n)
    ]
    counts = language_id.NgramHasher().count(pa.array([" aéa\nAÉA ", "", "漢"]))
    assert sorted(counts[counts > 0]) == sorted(collect_multiset(ngrams).values())


def test_held_out_documents_are_identified(spark, sample_dir):
    predictions = jobs.languages(spark, sample_dir).join(
        read(spark, sample_dir, "documents"), "doc_id"
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    assert predictions.where("held_out").agg(avg(is_correct)).first()[0] > 0.99


def test_prediction_uses_full_text_and_unknown_script_scores_low(spark, model):
    mostly_german = f"{generate_text(1, 2_000)} {generate_text(2, 9_000, 'de')}"
    texts = [
        mostly_german,
        generate_text(99, 4, "ru"),
        "漢字と仮名の文章です",
        "12 + 3",
    ]
    docs = documents(spark, list(enumerate(texts)))
    mixed, short, unknown, digits = (
        language_id.identify(docs, model).orderBy("doc_id").collect()
    )
    assert (mixed.lang_pred, short.lang_pred, digits.lang_pred) == ("de", "ru", "und")
    assert short.score > 0.9 and unknown.score < 0.1 and digits.score == 0
    russian_docs = language_id.filter_by_language(docs, model, languages=["ru"])
    assert rows(russian_docs.select("doc_id")) == [(1,)]


def test_ties_are_broken_alphabetically(spark):
    tied_model = language_id.train(
        create_df(
            spark, LABELLED_SCHEMA, ("b", generate_text(1)), ("a", generate_text(1))
        )
    )
    prediction = language_id.identify(
        documents(spark, [(1, generate_text(1))]), tied_model
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("a", pytest.approx(0.5))


def test_handles_edge_case_rows(spark, model, odd_rows):
    predictions = language_id.identify(documents(spark, odd_rows), model).collect()
    assert collect_multiset([row[:2] for row in predictions]) == collect_multiset(
        odd_rows
    )
    for row in predictions:
        assert (row.lang_pred == "und") == (
            not (row.text or "").strip()
        ) and 0 <= row.score <= 1


def test_posterior_matches_reference_naive_bayes(spark):
    def hash_ngrams(text):
        for ngram in (
            g
            for w in text.lower().split()
            for n in (1, 2)
            for g in windows(f" {w} ", n)
        ):
            hash_value = 0
            for char in ngram:
                hash_value = (hash_value + ord(char)) * int(GOLDEN_RATIO_64) % 2**64
                hash_value = (
                    (hash_value ^ hash_value >> 32) * int(GOLDEN_RATIO_64) % 2**64
                )
            yield hash_value >> 55

    def compute_joint_score(language, text):
        counts = Counter(
            b
            for lang, sample in labelled
            if lang == language
            for b in hash_ngrams(sample)
        )
        likelihood_ratios = (
            512 * 0.9 * counts[b] / counts.total() + 0.1 for b in hash_ngrams(text)
        )
        prior = sum(lang == language for lang, _ in labelled) / len(labelled)
        return prior * math.prod(likelihood_ratios) ** (1 / 2)

    labelled = [
        ("en", generate_text(1)),
        ("en", generate_text(2)),
        ("de", generate_text(3, 80, "de")),
    ]
    hasher = language_id.NgramHasher(max_order=2, bits=9)
    trained_model = language_id.train(
        create_df(spark, LABELLED_SCHEMA, *labelled), hasher, smoothing=0.1
    )
    texts = ["Er", "ein ing", "berth ung", "qq", "st ach re"]
    for row in language_id.identify(
        documents(spark, list(enumerate(texts))), trained_model
    ).collect():
        joint = {
            language: compute_joint_score(language, row.text)
            for language in ("de", "en")
        }
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / (1 + sum(joint.values())), rel=1e-4
        )


@pytest.mark.parametrize(
    ("budget", "bits"), [(language_id.MAX_MODEL_BYTES, 16), (5 << 20, 12)]
)
def test_model_with_300_languages_fits_memory_budget(spark, budget, bits):
    def make_text(language, seed):
        alphabet = random.Random(language).sample(
            "abcdefghijklmnopqrstuvwxyzäöüéèêñ", 6
        )
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(150))

    labelled = create_df(
        spark, LABELLED_SCHEMA, *((str(n), make_text(n, n)) for n in range(300))
    ).coalesce(2)
    trained_model = language_id.train(labelled, max_model_bytes=budget)
    assert (
        trained_model.hasher.bits == bits
        and trained_model.log_probabilities.nbytes <= budget
    )
    held_out_docs = documents(spark, [(n, make_text(n, 1_000 + n)) for n in range(300)])
    predictions = language_id.identify(held_out_docs, trained_model).collect()
    assert all(row.lang_pred == str(row.doc_id) for row in predictions)


def test_predicts_undetermined_without_labels_and_rejects_insufficient_budget(spark):
    docs = documents(spark, [(1, generate_text(1))])
    predictions = language_id.identify(docs, language_id.train(docs))
    assert rows(predictions.select("lang_pred", "score")) == [("und", 0)]
    with pytest.raises(ValueError, match="more than 1"):
        language_id.train(
            create_df(spark, LABELLED_SCHEMA, ("a", "x"), ("b", "y")),
            max_model_bytes=2_000,
        )
