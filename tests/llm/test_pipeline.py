"""Tests that each pipeline stage processes the previous stage's output. The email is synthetic."""

import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.corpus import vocabulary_file
from tallyhouse.llm.jobs import WORD_VOCABULARY
from tests.llm.samples import documents, replace_random_words, generate_text
from tests.support import collect_multiset, create_df, rows

QUESTION = generate_text(500, 20)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_df(
        spark, "item_id long, text string", (1, QUESTION), (2, generate_text(6))
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_drops_or_redacts_dirty_documents_and_keeps_clean_ones(spark, data_dir):
    clean_texts = {n: generate_text(n, 200) for n in range(10, 30)}
    dirty_texts = {
        1: "1234 5678 !!",
        30: clean_texts[10],
        31: replace_random_words(clean_texts[11], 0, 2),
        32: f"{generate_text(32)} {QUESTION.upper()}",
        33: f"{generate_text(33)} ada@example.com",
    }
    docs = documents(spark, list((clean_texts | dirty_texts).items())).withColumn(
        "lang", lit("en")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    tokenizer = Tokenizer.from_file(str(vocabulary_file(WORD_VOCABULARY)))
    expected_texts = clean_texts | {33: f"{generate_text(33)} [EMAIL]"}
    expected = {n: tokenizer.encode(text).ids for n, text in expected_texts.items()}
    result = corpus_pipeline.run(spark, data_dir)
    assert dict(rows(result.select("doc_id", "token_ids"))) == expected


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [1, 2, 3, None]),
        ("near_duplicates", [4, 5, None, 2**63 - 1]),
        ("decontamination", [6, None]),
        ("personal_data", []),
        ("tokenization", []),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, data_dir, odd_rows, name, dropped):
    docs = documents(spark, odd_rows).withColumn("lang", when(col("doc_id") != 5, "en"))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert name == "tokenization" or result.dtypes == docs.dtypes
    expected = collect_multiset([doc_id for doc_id, _ in odd_rows]) - collect_multiset(
        dropped
    )
    assert collect_multiset([row.doc_id for row in result.collect()]) == expected
