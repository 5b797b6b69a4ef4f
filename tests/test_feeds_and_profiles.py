"""Tests for home feeds and column profiles with hand-computed results. All names are fictional."""

import re
from datetime import datetime

from pyspark.sql.functions import lit, xxhash64

from tallyhouse.catalog import load_equivalent_sql
from tallyhouse.quality import jobs as quality
from tallyhouse.quality.profiles import column_profile
from tallyhouse.social import jobs as social
from tests.support import (
    assert_matches_sql,
    at,
    collect_multiset,
    create_df,
    physical_plan,
    records,
    write_tables,
)


def test_feed_returns_latest_photos_for_active_follows_between_existing_accounts(
    spark, tmp_path
):
    follows = [(1, 2), (1, 3), (1, 4), (1, 9), (9, 2), (2, 2), (4, 3)]
    events = [("follow", *pair, None) for pair in follows] + [("unfollow", 1, 4, None)]
    events += [("like", user, None, 21) for user in (1, 1, 9)] + [("like", 2, None, 30)]
    posts = [
        (20, 2, 1),
        (21, 2, 5),
        (22, 2, 0),
        (30, 3, 5),
        (31, 3, 1),
        (40, 4, 9),
        (90, 9, 9),
    ]
    photos = [(photo, owner, at(days=day)) for photo, owner, day in posts] + [
        (32, 3, None)
    ]
    events_with_ids = ((n, *event) for n, event in enumerate(events))
    data_dir = write_tables(
        tmp_path,
        accounts=records("id username", (1, "ann"), (2, " bob"), (3, None), (4, "dan")),
        photos=records("id user_id created_at", *photos),
        activity=records(
            "event_id kind user_id followee_id photo_id",
            *events_with_ids,
            created_at=at(),
        ),
    )
    assert collect_multiset(social.home_feed(spark, data_dir, k=3)) == collect_multiset(
        [
            (1, 1, 21, 2, " bob", at(days=5), 2, True),
            (1, 2, 30, 3, None, at(days=5), 1, False),
            (1, 3, 20, 2, " bob", at(days=1), 0, False),
            (4, 1, 30, 3, None, at(days=5), 1, False),
            (4, 2, 31, 3, None, at(days=1), 0, False),
        ]
    )


def test_followee_pruning_preserves_top_k_photos(spark, hostile_dir, as_if_huge):
    query = load_equivalent_sql(social.home_feed).replace("<= 20", "<= 2")
    assert_matches_sql(social.home_feed(spark, hostile_dir, k=2), query, hostile_dir)


def test_profile_orders_values_by_native_type_and_formats_as_strings(spark):
    # The first timestamp falls in a DST gap in the test session's time zone.
    dst_gap_ts = datetime(2018, 3, 11, 2, 30)
    later_ts = datetime(2019, 1, 31, 7, 5, 0, 120_000)
    schema = "n long, `a.b` string, money decimal(19,4), flag boolean, at timestamp_ntz, gap int"
    df = create_df(
        spark,
        schema,
        (10, "", -0.5, True, later_ts, None),
        (9, "😀 ", 100, False, dst_gap_ts, None),
        (2**63 - 1, "～", 20, None, later_ts, None),
        (10, None, None, None, None, None),
    )
    expected_timestamps = "2018-03-11 02:30:00.000000", "2019-01-31 07:05:00.120000"
    assert collect_multiset(
        column_profile({"t": df, "empty": create_df(spark, "n string")})
    ) == collect_multiset(
        [
            ("t", "n", 4, 0, 3, "9", str(2**63 - 1), "10", 2, None),
            ("t", "a.b", 4, 1, 3, "", "😀 ", "", 1, 2),
            ("t", "money", 4, 1, 3, "-0.5000", "100.0000", "-0.5000", 1, None),
            ("t", "flag", 4, 2, 2, "false", "true", "false", 1, None),
            ("t", "at", 4, 1, 2, *expected_timestamps, expected_timestamps[1], 2, None),
            ("t", "gap", 4, 4, 0, None, None, None, None, None),
            ("empty", "n", 0, 0, 0, None, None, None, None, None),
        ]
    )


def test_profile_scans_each_table_once_and_shuffles_twice(spark, hostile_dir):
    plan = physical_plan(quality.column_profile(spark, hostile_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (7, 2)


def test_per_column_and_single_pass_profiles_match(spark):
    timestamp = datetime(2018, 3, 11, 2, 30)
    schema = "n long, `a.b` string, money decimal(19,4), flag boolean, at timestamp_ntz, gap int"
    rows = [
        (10, "", -0.5, True, timestamp, None),
        (9, "😀 ", 100, False, None, None),
    ] * 2
    df = create_df(spark, schema, *rows, (None, "～", 20, None, None, None))
    tables = {"t": df, "empty": create_df(spark, "n string")}
    per_column, single_pass = (
        column_profile(tables, threshold_bytes) for threshold_bytes in (-1, 2**63)
    )
    assert per_column.dtypes == single_pass.dtypes and collect_multiset(
        per_column
    ) == collect_multiset(single_pass)


def test_large_table_profile_scans_each_column_separately(spark, tmp_path):
    row_count, path = 500_000, str(tmp_path / "large")
    spark.range(row_count).select(
        *(xxhash64("id", lit(c)).alias(c) for c in "abc")
    ).write.save(path)
    profile = column_profile({"large": spark.read.load(path)})
    plan = physical_plan(profile)
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "a:bigint",
        "b:bigint",
        "c:bigint",
    ]
    assert "Sort [" not in plan
    assert [row.distinct_count for row in profile.collect()] == [row_count] * 3
