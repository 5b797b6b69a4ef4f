"""Test that reports match their equivalent SQL and that their digests match the actual outputs."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit
from tokenizers import Tokenizer

from tallyhouse.catalog import load_equivalent_sql, get_module_jobs
from tallyhouse.cli import main
from tallyhouse.llm import corpus, jobs
from tallyhouse.llm.alignment import align
from tallyhouse.llm.corpus import read, vocabulary_file
from tallyhouse.sources.tables import SchemaMismatchError
from tests.llm.samples import documents
from tests.support import assert_matches_sql, collect_multiset, physical_plan, rows

# The addresses are made up for these tests.
TEXT = "Écrivez à ada@example.com ou à 192.0.2.1, s'il vous plaît."


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


@pytest.fixture
def data_dir(spark, tmp_path):
    docs = documents(spark, [(1, TEXT), (2, None), (3, f"{TEXT}!")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(
    "job", [jobs.benchmark_overlap, jobs.near_duplicates, jobs.collocations]
)
def test_report_matches_equivalent_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), load_equivalent_sql(job), sample_dir)


def test_personal_data_is_listed_by_kind_and_position(spark, data_dir):
    spans = "email:10:25,ip:31:40"
    pii_rows = [
        (doc_id, 1, 1, 0, 0, digest(spans.encode()), spans, 0, 0) for doc_id in (1, 3)
    ]
    expected = [*pii_rows, (2, 0, 0, 0, 0, digest(b""), "", 0, 0)]
    assert collect_multiset(jobs.personal_data(spark, data_dir)) == collect_multiset(
        expected
    )


def test_token_digests_match_tokenizers_library(spark, data_dir):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(jobs.WORD_VOCABULARY)))
    ids = tokenizer.encode(TEXT, add_special_tokens=False).ids
    packed = np.array(ids, "<u4").tobytes()
    end_token = b"\1\0\0\0"
    expected_round_trip = (
        1,
        len(ids),
        digest(packed),
        digest(tokenizer.decode(ids).encode()),
    )
    assert min(rows(jobs.token_round_trip(spark, data_dir))) == expected_round_trip
    expected_stored = [
        (1, 0, len(ids) + 1, crc32(packed + end_token)),
        (2, len(ids) + 1, 1, crc32(end_token)),
    ]
    assert sorted(rows(jobs.stored_tokens(spark, data_dir)))[:2] == expected_stored


def test_cli_reports_repeated_passages(spark, data_dir):
    main(
        ["repeated_passages", data_dir, "--save-to", f"{data_dir}/report"],
        get_module_jobs(jobs),
    )
    size = len(TEXT.encode())
    unchanged_rows = [(1, size, 0, 0, digest(TEXT.encode())), (2, 0, 0, 0, digest(b""))]
    expected = [*unchanged_rows, (3, size + 1, size, 1, digest(b"!"))]
    assert collect_multiset(
        spark.read.parquet(f"{data_dir}/report")
    ) == collect_multiset(expected)


def test_alignment_digest_matches_groups_and_is_empty_without_tokens(spark, data_dir):
    files = map(vocabulary_file, (jobs.BYTE_TOKENIZER, jobs.PIECE_VOCABULARY))
    groups = align(documents(spark, [(1, TEXT)]), *files).first().groups
    first, second, _ = sorted(rows(jobs.token_alignment(spark, data_dir)))
    assert first[-1] == digest(groups.encode()) and second == (2, 0, 0, 0, 0, 0, 0, "")


@pytest.mark.parametrize("test", [None, "(length(text) > 9) IS TRUE"])
def test_findings_above_broadcast_limit_shuffle_only_matching_documents(
    spark, monkeypatch, test
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
    docs = documents(spark, [(1, TEXT), (1, TEXT), (2, None), (None, "other")])
    findings = documents(spark, [(1, TEXT)]).select(
        corpus.row_key(), lit([7]).alias("spans")
    )
    joined = corpus.with_findings(docs, findings, test and expr(test))
    assert "Union" in physical_plan(joined) and sorted(joined.columns) == sorted(
        docs.columns
    )
    expected = [(1, 7), (1, 7), (2, None), (None, None)]
    assert collect_multiset(
        joined.select("doc_id", col("spans")[0])
    ) == collect_multiset(expected)


def test_rejects_documents_without_text_column(spark, tmp_path):
    documents(spark, []).drop("text").write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(SchemaMismatchError, match="text"):
        read(spark, str(tmp_path), "documents")
