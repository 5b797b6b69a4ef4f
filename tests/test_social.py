"""Tests for site constraints, the stored follows table and photo reports. Accounts are synthetic."""

import pytest

from tallyhouse.catalog import load_equivalent_sql
from tallyhouse.operators.integrity import IntegrityError
from tallyhouse.social import accounts, follows, hashtags, jobs, likes
from tallyhouse.social.terms import follow_events
from tallyhouse.sources.stored import Batch, StoredTable
from tallyhouse.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    at,
    collect_multiset,
    rows,
    table,
    write_tables,
)


def photos(spark, *tag_lists):
    records = (
        {"id": n, "user_id": 1, "tags": tags} for n, tags in enumerate(tag_lists)
    )
    return table(spark, "photos", *records)


def test_oldest_users_sorts_nulls_first_and_breaks_ties_by_lowest_id(spark):
    signup_times = {4: at(), 3: at(), 2: at(days=1), 9: None}
    accounts_df = table(
        spark,
        "accounts",
        *({"id": n, "created_at": t} for n, t in signup_times.items()),
    )
    assert [row.id for row in accounts.oldest_users(accounts_df, k=3).collect()] == [
        9,
        3,
        4,
    ]


def test_posts_per_user_returns_single_null_without_accounts(spark):
    assert rows(
        accounts.posts_per_user(photos(spark, []), table(spark, "accounts"))
    ) == [(None,)]


def test_duplicate_like_does_not_break_tie(spark):
    events = [
        {"kind": "like", "user_id": 7, "photo_id": photo_id} for photo_id in (1, 1, 0)
    ]
    activity_df = table(spark, "activity", *events)
    accounts_df = table(spark, "accounts", {"id": 1})
    most_liked_df = likes.most_liked_photos(
        photos(spark, [], []), activity_df, accounts_df
    )
    assert rows(most_liked_df.select("id", "total")) == [(0, 1)]


def test_counts_each_tag_once_per_photo(spark):
    photos_df = photos(spark, ["b", "b", "b", None], ["c", "a"], ["c"], [], None)
    assert rows(hashtags.top_hashtags(photos_df, k=2)) == [(2, "c"), (1, "a")]


def test_minor_fails_batch_in_strict_mode_and_is_quarantined_otherwise(spark, tmp_path):
    account_rows = [{"id": n, "age": age} for n, age in enumerate([17, 18, None])]
    data_dir = write_tables(tmp_path / "in", accounts=account_rows)
    output_dir = tmp_path / "out"
    with pytest.raises(IntegrityError, match=r"\[45000\] Must be an adult"):
        jobs.guard_adult(spark, data_dir, output_dir, strict=True)
    assert list(output_dir.rglob("*.parquet")) == []
    outcomes_df = jobs.guard_adult(spark, data_dir, output_dir).select(
        "age", "accepted"
    )
    assert collect_multiset(outcomes_df) == collect_multiset(
        [(17, False), (18, True), (None, True)]
    )


def test_self_follow_fails_batch_in_strict_mode(spark, hostile_dir):
    with pytest.raises(IntegrityError, match="can't follow yourself"):
        jobs.guard_self_follow(spark, hostile_dir, strict=True)


@pytest.mark.parametrize("cuts", [(), (2, 4), (1, 3, 6)])
def test_follows_and_unfollow_log_are_independent_of_batch_boundaries(
    spark, tmp_path, cuts
):
    kinds = ["unfollow", "follow", "follow", "unfollow", "unfollow", "follow", "follow"]
    events = [
        {
            "event_id": n,
            "kind": kind,
            "user_id": 1,
            "followee_id": 2,
            "created_at": at(days=n),
        }
        for n, kind in enumerate(kinds)
    ]
    follows_table = follows.open_follows(spark, tmp_path / "follows")
    unfollows_table = follows.open_unfollows(spark, tmp_path / "unfollows")
    for start, end in zip((0, *cuts), (*cuts, None)):
        duplicated_df = table(spark, "activity", *events[start:end] * 2)
        follows.merge_follows(
            follows_table,
            follow_events(duplicated_df),
            Batch(f"from {start}"),
            unfollows_table,
        )
    assert rows(follows_table.read()) == [(1, 2, at(days=5))]
    assert rows(unfollows_table.read()) == [(3, 1, 2, at(days=3))]


@pytest.mark.parametrize(
    ("job", "table_name", "version"),
    [
        (jobs.capture_unfollows, "follows", 1),
        (jobs.follows_merge, "follows", 2),
        (jobs.guard_self_follow, "follow_requests", 1),
        (jobs.purge_minors, "photos", 1),
    ],
)
def test_job_resumes_after_crash_and_rerun_is_idempotent(
    spark, hostile_dir, tmp_path, crash_before, job, table_name, version
):
    crash_before(table_name, version)
    with pytest.raises(SimulatedCrash):
        job(spark, hostile_dir, tmp_path)
    for _ in range(2):
        assert_matches_sql(
            job(spark, hostile_dir, tmp_path), load_equivalent_sql(job), hostile_dir
        )


def test_purge_deletes_exactly_the_audited_rows(spark, hostile_dir, tmp_path):
    audited_keys = set(rows(jobs.purge_minors(spark, hostile_dir, tmp_path)))
    for name in ("accounts", "photos", "activity"):
        rows_before = rows(read_table(spark, hostile_dir, name))
        rows_after = rows(StoredTable(spark, tmp_path / name).read())
        expected = [row for row in rows_before if (name, row[0]) not in audited_keys]
        assert len(rows_after) < len(rows_before)
        assert sorted(map(repr, rows_after)) == sorted(map(repr, expected))
