"""Streaming results are independent of input order, micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tallyhouse.catalog import load_equivalent_sql
from tallyhouse.session import settings
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_tables, stream_table
from tallyhouse.streaming import claims, jobs
from tallyhouse.streaming.journal import Journal
from tests.hostile_data import generate_adversarial_tables
from tests.support import (
    assert_matches_sql,
    at,
    collect_multiset,
    plans_of_writes,
    records,
    rows,
    write_tables,
)

NUM_BATCHES = 3


def make_event(event_id, kind, user_id, event_time, **extra_fields):
    return {
        "event_id": event_id,
        "kind": kind,
        "user_id": user_id,
        "created_at": event_time,
        **extra_fields,
    }


def test_small_batch_reads_similar_bytes_when_history_grows_tenfold(
    spark, tmp_path, monkeypatch
):
    storage_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    )
    original_read, bytes_read = Journal._read, []

    def instrumented_read(*args):
        history_df = original_read(*args)
        bytes_before = storage_stats.get("file").getLong("bytesRead")
        assert len(history_df.collect()) == 3
        bytes_read.append(storage_stats.get("file").getLong("bytesRead") - bytes_before)
        return history_df

    monkeypatch.setattr(Journal, "_read", instrumented_read)
    unfollows = [
        make_event(-n, "unfollow", n, at(days=1), followee_id=-1) for n in (1, 2, 3)
    ]
    for history_size in (40_000, 400_000):
        run_dir = tmp_path / str(history_size)
        data_dir = write_tables(
            run_dir, activity=[make_event(0, "follow", 0, at(), followee_id=-1)]
        )
        template_df = read_tables(spark, data_dir, "activity")["activity"]
        follows_df = template_df.withColumn(
            "event_id", explode(sequence(lit(1), lit(history_size)))
        )
        id_columns = dict.fromkeys(
            ["event_id", "user_id"], col("event_id").cast("long")
        )
        follows_df.withColumns(id_columns).write.parquet(
            f"{data_dir}/activity.parquet", mode="append"
        )
        jobs.capture_unfollows(spark, data_dir, run_dir / "out")
        write_tables(run_dir, activity=unfollows)
        # Disable vectored reads, which Hadoop does not count in bytesRead.
        with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
            assert jobs.capture_unfollows(spark, data_dir, run_dir / "out").count() == 3
    journal_bytes = sum(
        file.stat().st_size for file in run_dir.glob("out/*/journal/*/*.parquet")
    )
    # Every read fills a 64 KB buffer, even when the requested page or footer is smaller.
    assert (
        30_000 < bytes_read[1] < 2 * bytes_read[0] and bytes_read[1] < journal_bytes / 5
    )


def test_batch_written_without_checkpoint_commit_is_not_applied_twice(spark, tmp_path):
    worksheets = generate_adversarial_tables(seed=3)["reserving_tool"]
    data_dir = write_tables(tmp_path, reserving_tool=worksheets[:99])
    output_dir = tmp_path / "out"
    job = jobs.first_last_publish
    job(spark, data_dir, output_dir)
    checkpoint_dir = output_dir / "first_last_publish" / "checkpoint"
    assert "RocksDB" in (checkpoint_dir / "offsets" / "0").read_text()
    for commit_file in (checkpoint_dir / "commits").iterdir():
        commit_file.unlink()
    write_tables(tmp_path, reserving_tool=worksheets[99:])
    assert_matches_sql(
        job(spark, data_dir, output_dir), load_equivalent_sql(job), data_dir
    )


def test_running_query_processes_new_files_and_preserves_session_config(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in")
    conf_before = dict(spark.conf.getAll)
    pipeline = claims.current_examiner(
        stream_table(spark, data_dir, "claim_log"), tmp_path / "out"
    )
    query = pipeline.start("100 milliseconds")
    try:
        for minute, examiner, expected in [
            (5, "amy", "amy"),
            (1, "old", "amy"),
            (9, None, None),
        ]:
            entry = {"pk": 1, "field_name": "ExaminerCode", "new_value": examiner}
            write_tables(
                tmp_path / "in", claim_log=[{**entry, "entry_date": at(minutes=minute)}]
            )
            query.processAllAvailable()
            assert rows(pipeline.table.read().select("current_examiner")) == [
                (expected,)
            ]
    finally:
        query.stop()
    assert dict(spark.conf.getAll) == conf_before


def test_late_follow_does_not_restore_pair_and_self_follows_are_quarantined(
    spark, tmp_path
):
    def run_batch(*events):
        data_dir = write_tables(tmp_path / "in", activity=events)
        return rows(jobs.follower_counts(spark, data_dir, tmp_path / "out"))

    self_follow = make_event(9, "follow", 2, at(), followee_id=2)
    assert run_batch(make_event(1, "follow", 1, at(), followee_id=2), self_follow) == [
        (2, 1)
    ]
    assert (
        run_batch(make_event(3, "unfollow", 1, at(days=2), followee_id=2), self_follow)
        == []
    )
    assert run_batch(make_event(2, "follow", 1, at(days=1), followee_id=2)) == []
    quarantine = StoredTable(
        spark, tmp_path / "out" / "follower_counts" / "self_follows"
    )
    assert rows(quarantine.read()) == [(9, 2, 2, "45000", "You can't follow yourself")]


def test_late_events_add_and_replace_logged_unfollows(spark, tmp_path):
    def run_batch(*events):
        activity = [
            make_event(day, kind, 1, at(days=day), followee_id=2)
            for day, kind in events
        ]
        unfollows_df = jobs.capture_unfollows(
            spark, write_tables(tmp_path, activity=activity), tmp_path / "out"
        )
        return sorted(row.event_id for row in unfollows_df.collect())

    assert run_batch(
        (5, "unfollow"), (6, "follow"), (9, "unfollow"), (9, "unfollow")
    ) == [9]
    assert run_batch((1, "follow"), (7, "follow"), (9, "unfollow")) == [5, 9]
    assert run_batch((3, "unfollow"), (5, "unfollow"), (7, "follow")) == [3, 9]
    assert run_batch((4, "follow")) == [3, 5, 9]


def test_like_is_buffered_until_photo_arrives_and_uses_earliest_event_time(
    spark, tmp_path
):
    def run_batch(**tables):
        data_dir = write_tables(tmp_path / "in", **tables)
        return rows(jobs.photo_likes(spark, data_dir, tmp_path / "out"))

    assert (
        run_batch(activity=[make_event(1, "like", 5, at(hours=24), photo_id=1)]) == []
    )
    assert run_batch(photos=[{"id": 1, "created_at": at()}]) == [(1, 1, 0)]
    assert run_batch(activity=[make_event(2, "like", 5, at(), photo_id=1)]) == [
        (1, 1, 1)
    ]
    assert run_batch(
        activity=[make_event(3, "like", 5, at(seconds=-1), photo_id=1)]
    ) == [(1, 1, 0)]


def test_current_examiner_keeps_reassigned_examiner_and_includes_late_ties(
    spark, tmp_path
):
    def run_batch(*entries):
        claim_log = records(
            "new_value entry_date", *entries, pk=2**62 + 1, field_name="ExaminerCode"
        )
        data_dir = write_tables(tmp_path / "in", claim_log=claim_log)
        return collect_multiset(
            jobs.current_examiner(spark, data_dir, tmp_path / "out")
        )

    later_ts = at(microseconds=1)
    amy_row = (2**62 + 1, "amy", later_ts)
    unassigned_row = (2**62 + 1, None, later_ts)
    assert len(run_batch(("amy", at()), ("bob", at()))) == 2
    assert run_batch(("amy", later_ts)) == collect_multiset([amy_row])
    assert run_batch((None, later_ts), ("cat", at())) == collect_multiset(
        [amy_row, unassigned_row]
    )


def test_static_tables_are_joined_before_the_stream_starts(
    spark, hostile_dir, tmp_path
):
    static_tables = read_tables(spark, hostile_dir, "claimant", "claim", "staff")
    plans = []
    reserve_stream = stream_table(spark, hostile_dir, "reserve")
    pipeline = claims.total_incurred(reserve_stream, **static_tables, path=tmp_path)
    with plans_of_writes(plans.append):
        pipeline.run()
    assert plans and not any("examiner_code" in plan for plan in plans)


def test_only_likes_with_unmatched_photos_remain_buffered(spark, tmp_path):
    likes = [
        make_event(1, "like", 5, at(), photo_id=1),
        make_event(2, "like", 5, at(), photo_id=2),
    ]
    for batch in ({"activity": likes}, {"photos": [{"id": 1}]}):
        jobs.photo_likes(
            spark, write_tables(tmp_path / "in", **batch), tmp_path / "out"
        )
    pending_likes = StoredTable(
        spark, tmp_path / "out" / "photo_likes" / "waiting_likes"
    )
    assert rows(pending_likes.read()) == [(2, 5, at())]
