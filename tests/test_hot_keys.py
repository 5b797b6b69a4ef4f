"""Tests that splitting hot keys reduces partition skew without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, last, lead, lit, when

from tallyhouse.operators.groups import repeat_rows
from tallyhouse.operators.joins import CachedSaltedJoin, grid_join, skew_join
from tallyhouse.operators.ordered import OrderedGroups, as_of_join
from tallyhouse.plans import sizing
from tallyhouse.plans.checkpoints import materialize
from tallyhouse.plans.hot_keys import find_hot_keys, find_self_join_hot_keys
from tallyhouse.session import settings
from tests.support import (
    collect_multiset,
    create_df,
    largest_partition_share,
    physical_plan,
    rows,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Skewed data: key 0 and the null key each hold a third of the rows, and `time` is constant."""
    remainder = col("id") % 3
    key = when(remainder == 0, 0).when(remainder == 1, col("id"))
    return materialize(
        spark.range(600_000).select("id", key.alias("key"), lit(1).alias("time"))
    )


@pytest.fixture(scope="module")
def small(spark):
    rng = random.Random(3)
    keys = [None, "a", "a", "a", "b", "c"]
    times = [None, 1, 2, 3]
    values = [None, None, -2, 5]
    random_rows = [
        (row_id, *map(rng.choice, (keys, times, values))) for row_id in range(150)
    ]
    return create_df(
        spark,
        "id long, key string, time int, value int",
        *random_rows,
        (150, "lone", 1, None),
    )


def test_find_hot_keys_returns_only_high_frequency_keys(lopsided):
    assert set(find_hot_keys(lopsided, ["key"]).values["key"].to_pylist()) == {0, None}
    assert find_hot_keys(lopsided, ["id"]) is None


def test_skew_join_distributes_hot_and_null_keys_across_partitions(spark, lopsided):
    lookup_df = lopsided.groupBy("key").count()
    with settings(spark, MANY_PARTITIONS_CONF):
        joined_df = skew_join(
            lopsided, materialize(lookup_df), ["key"], "left", spread_by=["id"]
        )
        assert largest_partition_share(joined_df) < 0.2


def test_slices_are_balanced_when_all_rows_have_same_time(spark, lopsided):
    with settings(spark, MANY_PARTITIONS_CONF):
        groups = OrderedGroups.of(lopsided, ["key"], ["time", "id"])
    max_slice_size = (
        groups.rows.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 80_000


def test_plan_stays_small_with_thousands_of_slices(spark, lopsided, as_if_huge):
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        groups = OrderedGroups.of(lopsided, ["key"], ["time", "id"])
        plan = physical_plan(groups.with_running_total("n", lit(1)).to_frame())
    assert len(plan) < 50_000


def test_repeat_rows_distributes_copies_of_one_row_across_partitions(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        repeated_df = repeat_rows(create_df(spark, "n long", (1_000_001,)), "n")
        assert largest_partition_share(repeated_df) < 0.2
        assert rows(repeated_df.agg(count_distinct("n"), F.max("n"))) == [
            (1_000_001, 1_000_001)
        ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, small, as_if_huge, how):
    lookup_df = create_df(
        spark, "key string, label int", ("a", 1), ("a", 2), ("lone", 3), (None, 4)
    )
    joined_df = skew_join(small, lookup_df, ["key"], how, spread_by=["id"])
    assert "_salt" in physical_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        small.join(lookup_df, "key", how)
    )


def test_skew_join_rejects_full_outer_join(small):
    with pytest.raises(ValueError, match="cannot be salted"):
        skew_join(small, small, ["key"], "full", spread_by=["id"])


def test_grid_join_matches_plain_join(small, as_if_huge):
    left_df = small.select("key", "id")
    right_df = small.select("key", col("id").alias("other"))
    joined_df = grid_join(
        left_df, right_df, ["key"], hot=find_self_join_hot_keys(small, ["key"])
    )
    assert "_line" in physical_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(right_df, "key")
    )


def test_cached_salted_join_shuffles_only_lookup_side(spark, small, as_if_huge):
    lookup_df = create_df(spark, "key string, label int", ("a", 1))
    with CachedSaltedJoin(small, ["key"], spread_by=["id"]) as cached_join:
        joined_df = cached_join.left_join(lookup_df)
        plan_above_cache = physical_plan(joined_df).partition("InMemoryTableScan")[0]
        assert (
            "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
        )
        assert collect_multiset(joined_df) == collect_multiset(
            small.join(lookup_df, "key", "left")
        )


@pytest.mark.parametrize("sliced", [False, True])
def test_ordered_groups_match_native_window_functions(request, small, sliced):
    if sliced:
        request.getfixturevalue("as_if_huge")
    value = col("value")
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("time", "id")
    groups = OrderedGroups.of(small, ["key"], ["time", "id"])
    assert groups.sliced == sliced
    for result, window_exprs in [
        (groups.with_running_total("x", value), [F.sum(value).over(ordered_window)]),
        (groups.with_last_known("x", value), [last(value, True).over(ordered_window)]),
        (groups.with_previous("x", value), [lag(value).over(ordered_window)]),
        (groups.with_next("x", value), [lead(value).over(ordered_window)]),
        (
            groups.with_range("x", "y", value),
            [F.min(value).over(key_window), F.max(value).over(key_window)],
        ),
    ]:
        assert collect_multiset(result.to_frame()) == collect_multiset(
            small.select("*", *window_exprs)
        )


def test_with_next_skips_slices_emptied_by_filter(small, as_if_huge):
    predicate = col("id") < 12
    groups = OrderedGroups.of(small, ["key"], ["time", "id"]).where(predicate)
    expected_next_id = lead("id").over(Window.partitionBy("key").orderBy("time", "id"))
    result_df = groups.with_next("x", col("id")).to_frame()
    assert collect_multiset(result_df) == collect_multiset(
        small.where(predicate).select("*", expected_next_id)
    )


def test_as_of_join_uses_effective_record_even_if_value_is_null(
    spark, small, as_if_huge
):
    valid_rows = [("a", 1, "first"), ("a", 3, None), ("b", 2, "late")]
    invalid_rows = [(None, 1, "keyless"), ("c", None, "undated")]
    history_df = create_df(
        spark, "key string, time int, state string", *valid_rows, *invalid_rows
    )
    expected_states = {
        ("a", 1): "first",
        ("a", 2): "first",
        ("b", 2): "late",
        ("b", 3): "late",
    }
    joined_df = as_of_join(small, history_df, ["key"], "time", row_id="id")
    assert collect_multiset(joined_df) == collect_multiset(
        [(*row, expected_states.get(row[1:3])) for row in rows(small)]
    )


def test_lookup_is_broadcast_only_within_size_threshold(
    lopsided, as_if_huge, monkeypatch
):
    def is_broadcast():
        lookup_df = sizing.broadcast_if_small(lopsided.select("id"))
        return "BroadcastHashJoin" in physical_plan(lopsided.join(lookup_df, "id"))

    assert is_broadcast()
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 1000)
    assert not is_broadcast()
