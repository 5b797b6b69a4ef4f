"""From raw documents to token ids: identify, deduplicate, decontaminate, sanitize, tokenize.

Each stage consumes the full output of the previous stage and is checkpointed to Parquet before the
next one starts, so losing an executor recomputes at most part of one stage. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output.
Every stage processes each text in full, so task memory grows with the longest document.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm import bpe, language_id
from tallyhouse.llm.corpus import is_held_out, read, vocabulary_file
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import deduplicate_by_similarity
from tallyhouse.llm.jobs import WORD_VOCABULARY
from tallyhouse.llm.sanitization import with_sanitized_texts
from tallyhouse.plans.checkpoints import ScratchSpace, materialize
from tallyhouse.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are likely written in one of the corpus's labeled languages.

    Null texts and texts without letters are dropped. Classification uses every word, regardless of
    text length, and duplicate rows are kept or dropped together. If no document has a ``lang``
    label to train on, no language can be identified and all rows are dropped.
    """
    return language_id.filter_by_language(
        docs, language_id.train(docs.where(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id (nulls last).

    Documents are linked at a Jaccard similarity threshold of 80% over all their five-word shingles,
    regardless of text length. Null and blank texts never match and are kept, except that rows with
    the same id and text are always deduplicated.
    """
    return deduplicate_by_similarity(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item.

    A single match anywhere drops the document, regardless of its length. Null and empty texts are
    kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and sensitive terms, then recompute ``n_chars``.

    No rows are dropped, and null and empty texts are unchanged. Terms are masked regardless of
    their distance from the associated identifier. Duplicate rows are masked identically.
    """
    return with_sanitized_texts(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with SHA-256 digests of the ids and the decoded text.

    Null and empty texts produce no tokens. Long texts are never truncated. Duplicate rows are kept.
    """
    encoded_df = bpe.round_trip(docs, vocabulary_file(WORD_VOCABULARY))
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final output is kept on disk."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents and benchmark")
    parser.add_argument("output_dir", help="new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
