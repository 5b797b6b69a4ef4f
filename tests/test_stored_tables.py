"""Tests for atomic, idempotent writes to stored tables and for scratch space isolation."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, sha1, upper, when

from tallyhouse.plans.checkpoints import ScratchSpace, materialize, get_checkpoint_dir
from tallyhouse.sources import stored
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import DOUBLE, ID, TEXT, build_schema
from tallyhouse.sources.stored import Batch, BatchConflictError, StoredTable
from tallyhouse.sources.tables import SchemaMismatchError
from tests.support import (
    SimulatedCrash,
    collect_multiset,
    create_df,
    physical_plan,
    rows,
)

NOTES_SCHEMA = build_schema(id=ID, note=TEXT)


@pytest.fixture
def notes(spark):
    return lambda *values: create_df(spark, "id long, note string", *values)


@pytest.fixture
def plain(spark, tmp_path):
    return StoredTable.create(spark, tmp_path / "plain", NOTES_SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return StoredTable.create(spark, tmp_path / "keyed", NOTES_SCHEMA, key=["id"])


def test_new_table_is_empty_with_declared_schema(plain):
    assert plain.read().dtypes == [("id", "bigint"), ("note", "string")]
    assert rows(plain.read()) == rows(plain.read_rejected()) == []


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path / "nothing").read()


def test_named_batch_is_idempotent_across_runs(spark, plain, notes):
    plain.append(notes((1, "a")), Batch("monday"))
    reopened = StoredTable.create(spark, plain.path, NOTES_SCHEMA)
    reopened.append(notes((1, "a")), Batch("monday"))
    reopened.append(notes((2, "b")), Batch("tuesday"))
    assert collect_multiset(plain.read()) == collect_multiset([(1, "a"), (2, "b")])


def test_reused_batch_name_with_new_fingerprint_allows_replace_but_not_append(
    plain, notes
):
    plain.append(notes((1, "a")), Batch("monday", fingerprint="a"))
    with pytest.raises(BatchConflictError, match="monday"):
        plain.append(notes((2, "b")), Batch("monday", fingerprint="b"))
    plain.replace(notes((2, "b")), Batch("monday", fingerprint="b"))
    assert rows(plain.read()) == [(2, "b")]


def test_failed_write_commits_no_rows(plain, notes):
    failing_expr = when(col("id") == 2, raise_error("unwritable")).otherwise(
        col("note")
    )
    with pytest.raises(SparkRuntimeException, match="unwritable"):
        plain.append(
            materialize(notes((1, "a"), (2, "b"))).withColumn("note", failing_expr)
        )
    assert rows(plain.read()) == []


def test_uncommitted_write_can_be_retried(plain, notes, crash_before):
    crash_before("plain", 1)
    with pytest.raises(SimulatedCrash):
        plain.append(notes((1, "a")), Batch("monday"))
    assert rows(plain.read()) == []
    plain.append(notes((1, "a")), Batch("monday"))
    assert rows(plain.read()) == [(1, "a")]


def test_replacing_table_from_itself_preserves_reader_snapshot(plain, notes):
    plain.append(notes((1, "a")))
    snapshot_df = plain.read()
    plain.replace(snapshot_df.withColumn("note", upper("note")))
    assert (rows(snapshot_df), rows(plain.read())) == ([(1, "a")], [(1, "A")])


def test_rejected_rows_keep_their_extra_columns(plain, notes):
    reason = when(col("note").isNull(), "blank")
    validated_df = notes((1, "a"), (2, None)).withColumn("reason", reason)
    plain.append(validated_df, reject_when=col("reason").isNotNull())
    assert (rows(plain.read()), rows(plain.read_rejected())) == (
        [(1, "a")],
        [(2, None, "blank")],
    )


def test_upsert_inserts_updates_deletes_and_reinserts(keyed, notes):
    is_deleted = col("note") == "gone"
    keyed.upsert(notes((1, "a"), (2, "b"), (3, "c"), (None, "d")))
    keyed.upsert(
        notes((1, None), (2, "gone"), (3, "gone"), (4, "new")), delete_when=is_deleted
    )
    keyed.upsert(notes((3, "back"), (None, "e")))
    assert collect_multiset(keyed.read()) == collect_multiset(
        [(1, None), (3, "back"), (4, "new"), (None, "e")]
    )
    assert rows(keyed.read(matching=notes((2, ""), (3, "")).select("id"))) == [
        (3, "back")
    ]


def test_small_key_filter_is_applied_before_shuffle(keyed, notes):
    keyed.upsert(notes((1, "a")))
    keyed.upsert(notes((1, "b")))
    plan = physical_plan(keyed.read(matching=materialize(notes((1, "")).select("id"))))
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_upserts_are_compacted_without_rewriting_initial_load(
    keyed, notes, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 3)
    keyed.upsert(notes((8, "stays"), (9, "goes")))
    (initial_folder,) = keyed.live_folders()
    keyed.upsert(notes((9, None)), delete_when=lit(True))
    for batch_id in range(5):
        keyed.upsert(notes((batch_id % 2, str(batch_id))), Batch("stream", batch_id))
    expected = collect_multiset([(0, "4"), (1, "3"), (8, "stays")])
    assert len(keyed.live_folders()) <= 3 and initial_folder in keyed.live_folders()
    assert collect_multiset(keyed.read()) == expected

    keyed.compact()
    keyed.upsert(notes((0, "replayed")), Batch("stream", 2))
    assert collect_multiset(keyed.read()) == expected
    assert "Exchange" not in physical_plan(keyed.read())


@pytest.mark.parametrize("kind", ["plain", "keyed"])
def test_small_writes_are_compacted_without_rewriting_bulk_load(
    request, spark, notes, kind
):
    table = request.getfixturevalue(kind)
    write = (
        table.upsert
        if kind == "keyed"
        else partial(table.append, reject_when=col("id") == 7)
    )
    write(notes((0, "small start")))
    write(spark.range(100, 50_100).select("id", sha1(F.hex("id")).alias("note")))
    bulk_folder = table.live_folders()[-1]
    for row_id in range(1, 41):
        write(notes((row_id, "small")))
        assert (
            len(table.live_folders()) <= stored.MAX_FOLDERS
            and bulk_folder in table.live_folders()
        )
    assert table.read().count() + table.read_rejected().count() == 50_041
    assert rows(table.read_rejected()) == ([(7, "small")] if kind == "plain" else [])


def test_large_key_filter_is_applied_before_shuffle(keyed, notes, as_if_huge):
    keyed.upsert(notes((1, "a"), (2, "b")))
    keyed.upsert(notes((1, "c")))
    matched_df = keyed.read(matching=notes((1, "")).select("id"))
    plan = physical_plan(matched_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert rows(matched_df) == [(1, "c")]


def test_compaction_keeps_rejected_rows_separate(plain, notes):
    for note in (None, "a"):
        plain.append(notes((1, note)), reject_when=col("note").isNull())
    plain.compact()
    assert len(plain.live_folders()) == 1
    assert (rows(plain.read()), rows(plain.read_rejected())) == (
        [(1, "a")],
        [(1, None)],
    )


def test_add_column_does_not_rewrite_data(plain, notes):
    plain.append(notes((1, "a")))
    folders = plain.live_folders()
    plain.add_column("weight", DOUBLE)
    plain.add_column("weight", DOUBLE)
    assert (rows(plain.read()), plain.live_folders()) == ([(1, "a", None)], folders)


def test_partition_pruning_applies_across_writes(spark, tmp_path, notes):
    table = StoredTable.create(spark, tmp_path, NOTES_SCHEMA, partition_by=["note"])
    table.append(notes((1, "a/b"), (2, None)))
    table.append(notes((3, "a/b"), (4, "007")))
    assert collect_multiset(table.read()) == collect_multiset(
        [(1, "a/b"), (2, None), (3, "a/b"), (4, "007")]
    )
    assert "DataFilters: []" in physical_plan(table.read().where("note = '007'"))


def test_rejects_schema_mismatch_and_unsupported_write_mode(spark, plain, keyed, notes):
    with pytest.raises(SchemaMismatchError, match="note:string"):
        plain.append(create_df(spark, "id long, note int", (1, 1)))
    with pytest.raises(SchemaMismatchError):
        StoredTable.create(spark, plain.path, build_schema(other=ID))
    with pytest.raises(ValueError, match="use upsert"):
        keyed.append(notes())
    with pytest.raises(ValueError, match="use append"):
        plain.upsert(notes())


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("1.json", "first é")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first é"


def test_scratch_space_cleans_up_only_its_own_files(spark, notes):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(notes((1, "a")))
    paths_before = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        assert rows(scratch.save(materialized_df)) == [(1, "a")]
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
