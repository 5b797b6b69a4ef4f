"""Tests that no operator truncates multi-megabyte texts. The email and secret are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import digests, jobs, secret_scan
from tallyhouse.llm.corpus import read, vocabulary_file
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text
from tests.support import create_df, rows

QUESTION = "which of these ten made up words ends the long text"
ENDING = f" {QUESTION}\n{'hocus pocus. ' * 10}token = 'open sesame' the@example.com"


@pytest.fixture(scope="module")
def text():
    return generate_text(0, 500_000)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, text):
    """Write the input tables: document 0 is long, 1 is a copy plus ENDING, the rest are short."""
    directory = tmp_path_factory.mktemp("long")
    texts = [text, text + ENDING, *(generate_text(n, 200) for n in range(2, 12))]
    tables = {
        "documents": documents(spark, list(enumerate(texts))).withColumn(
            "lang", lit("en")
        ),
        "benchmark": create_df(spark, "item_id long, text string", (7, QUESTION)),
        "labels": create_df(
            spark, "doc_id long, quality int", *((n, int(n < 2)) for n in range(12))
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def get_longest_doc_row(result):
    return next(row for row in result.collect() if row.doc_id == 1)


def test_personal_data(spark, data_dir, text):
    end = len(text + ENDING)
    assert len(text) > 3_000_000
    assert (
        get_longest_doc_row(jobs.personal_data(spark, data_dir)).spans
        == f"email:{end - 15}:{end}"
    )


def test_quality_and_language(spark, data_dir):
    assert 0 <= get_longest_doc_row(jobs.quality_scores(spark, data_dir)).score <= 1
    assert get_longest_doc_row(jobs.languages(spark, data_dir))[2:] == ("en", 1)


def test_token_ids(spark, data_dir, text):
    def count_tokens(vocabulary_name, full_text):
        tokenizer = Tokenizer.from_file(str(vocabulary_file(vocabulary_name)))
        return len(tokenizer.encode(full_text, add_special_tokens=False))

    expected = count_tokens(jobs.WORD_VOCABULARY, text + ENDING)
    assert (
        get_longest_doc_row(jobs.token_round_trip(spark, data_dir)).n_tokens == expected
    )
    assert (
        get_longest_doc_row(jobs.stored_tokens(spark, data_dir)).n_tokens
        == expected + 1
    )
    aligned = get_longest_doc_row(jobs.token_alignment(spark, data_dir))
    assert aligned.n_a == count_tokens(jobs.BYTE_TOKENIZER, f" {text}{ENDING}")


def test_benchmark_overlap(spark, data_dir):
    assert get_longest_doc_row(jobs.benchmark_overlap(spark, data_dir))[2:4] == (11, 1)


def test_repeated_passages(spark, data_dir, text):
    assert get_longest_doc_row(jobs.repeated_passages(spark, data_dir))[2:4] == (
        len(text),
        1,
    )


def test_fertility(spark, data_dir, text):
    counts = brute_force.word_counts(text + ENDING)
    assert get_longest_doc_row(jobs.fertility_verdicts(spark, data_dir))[1:6] == counts


def test_secrets(spark, data_dir):
    untrained_model = secret_scan.SecretModel(None, frozenset())
    scanned = secret_scan.scan(read(spark, data_dir, "documents"), untrained_model)
    assert get_longest_doc_row(scanned).redacted_text.endswith(
        ENDING.replace("open sesame", "[SECRET]")
    )


def test_fingerprints(spark, data_dir):
    fingerprints = dict(rows(jobs.fingerprints(spark, data_dir)))
    assert (
        0.999 < digests.likeness(fingerprints[0], fingerprints[1]) <= 1
        and fingerprints[0] != fingerprints[1]
    )
    assert digests.likeness(fingerprints[0], fingerprints[2]) < 0.001


def test_collocations(spark, data_dir):
    top_row = jobs.collocations(spark, data_dir, k=1).first()
    assert (top_row.phrase, top_row.a, top_row.score) == ("hocus pocus", 10, 1_000_000)


def test_pipeline_end_to_end(spark, data_dir):
    token_counts = Counter(
        dict(rows(corpus_pipeline.run(spark, data_dir).select("doc_id", "n_tokens")))
    )
    assert sorted(token_counts) == [0, *range(2, 12)] and token_counts[0] > 500_000
