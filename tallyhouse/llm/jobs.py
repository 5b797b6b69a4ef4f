"""Report jobs, one per corpus operator, each run over all documents in a data directory.

Reports contain hashes instead of full texts and token ids, so two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    transform,
    when,
)

from tallyhouse.llm import (
    bpe,
    digests,
    fertility,
    language_id,
    quality_classifier,
    secret_scan,
)
from tallyhouse.llm.alignment import align, count_linked_pairs, with_link_counts
from tallyhouse.llm.collocations import top_phrases
from tallyhouse.llm.corpus import is_held_out, read, vocabulary_file
from tallyhouse.llm.decontamination import find_overlap
from tallyhouse.llm.identifiers import DETECTORS
from tallyhouse.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from tallyhouse.llm.sanitization import sanitize
from tallyhouse.llm.suffix_dedup import remove_duplicate_substrings
from tallyhouse.llm.token_store import read_tokens, write_tokens
from tallyhouse.plans.checkpoints import ScratchSpace, materialize, resolve_output_dir
from tallyhouse.session import settings

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Spark's default Parquet batch size of 4,096 rows is too large for rows with thousands of values.
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "256"}


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, including terms that could allow re-identification."""
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return sanitize(read(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(_listed(filter_spans(*kinds)), 256).alias("base_sha256"),
        _listed(col("spans")).alias("spans"),
        *map(count_spans, ["generalized", "removed"]),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier, excluding the held-out split, and score every document."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    model = quality_classifier.train(docs.where(~is_held_out()), labels)
    return quality_classifier.score(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "ridge_score",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and report checksums."""
    path = resolve_output_dir(spark, output_dir)
    vocab_path = _word_vocabulary_path(vocabulary_dir)
    write_tokens(read(spark, data_dir, "documents"), path, vocab_path, end_id)
    checksum = crc32("id_bytes").alias("ids_crc32")
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", checksum)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_overlap(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def languages(
    spark: SparkSession,
    data_dir: str,
    max_model_bytes: int = language_id.MAX_MODEL_BYTES,
) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = read(spark, data_dir, "documents")
    model = language_id.train(
        docs.where(~is_held_out()), max_model_bytes=max_model_bytes
    )
    predictions = language_id.identify(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 4,
    min_percent: int = 85,
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, optionally counting its links."""
    docs = read(spark, data_dir, "documents")
    return cluster_near_duplicates(
        docs, SimilarityConfig(shingle_words, min_percent), count_links
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report hashes of the token ids and decoded text."""
    encoded = bpe.round_trip(
        read(spark, data_dir, "documents"), _word_vocabulary_path(vocabulary_dir)
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Report how many bytes of each document duplicate earlier ones, and a hash of the rest."""
    size = aggregate(
        "removed_spans", lit(0), lambda acc, s: acc + s["end"] - s["start"]
    )
    return remove_duplicate_substrings(
        read(spark, data_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        size.cast("long").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def fertility_verdicts(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Check each document's length, repetition and tokenizer fertility relative to its language."""
    paths = (
        vocabulary_file(name, vocabulary_dir)
        for name in (PIECE_VOCABULARY, BYTE_VOCABULARY)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return fertility.evaluate_fertility(
        read(spark, data_dir, "documents"), *paths
    ).select(
        "doc_id", *count_cols, "base_failed", "kept", "script", *fertility.TOLERANCES
    )


def secrets(
    spark: SparkSession,
    data_dir: str,
    findings: str | DataFrame,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Scan for credentials, training on labelled ``findings`` (a DataFrame or Parquet path)."""
    labelled = (
        findings if isinstance(findings, DataFrame) else spark.read.parquet(findings)
    )
    dictionary = secret_scan.read_dictionary(_word_vocabulary_path(vocabulary_dir))
    model = secret_scan.train(labelled, dictionary)
    return secret_scan.scan(read(spark, data_dir, "documents"), model).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        _listed(col("secrets")).alias("spans"),
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a similarity digest for each document."""
    docs = read(spark, data_dir, "documents")
    fingerprinted = digests.with_fingerprints(
        docs, digests.build_entropy_histogram(docs)
    )
    return fingerprinted.select("doc_id", "fingerprint")


def token_alignment(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' output per document and report corpus frequencies of the links."""
    paths = (
        vocabulary_file(name, vocabulary_dir)
        for name in (BYTE_TOKENIZER, PIECE_VOCABULARY)
    )
    base_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = align(read(spark, data_dir, "documents"), *paths)
    with ScratchSpace(spark) as scratch, settings(
        spark, _SMALL_READ_BATCH_CONF, only_unset=True
    ):
        aligned = scratch.save(
            aligned.select(*base_cols, "links", digest.alias("groups_sha256"))
        )
        with_counts = with_link_counts(
            aligned, scratch.save(count_linked_pairs(aligned))
        )
        return materialize(
            with_counts.select(*base_cols, "n_best", "count_sum", "groups_sha256")
        )


def collocations(spark: SparkSession, data_dir: str, k: int = 2000) -> DataFrame:
    """Return the top-scoring bigram and trigram collocations for each language."""
    return top_phrases(read(spark, data_dir, "documents"), k)


def _word_vocabulary_path(vocabulary_dir: str | None) -> str:
    return str(vocabulary_file(WORD_VOCABULARY, vocabulary_dir))


def _listed(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
