"""Tests for the group, pivot and hierarchy operators."""

import pytest
from pyspark.sql.functions import col, desc

from tallyhouse.operators import groups
from tallyhouse.operators.hierarchy import ancestry, with_ancestors
from tallyhouse.operators.pivot import parent_bucket, pivot_sum
from tallyhouse.session import settings
from tests.support import collect_multiset, create_df, physical_plan, rows

READINGS_SCHEMA = "key string, time int, value int"


def test_latest_per_key_keeps_ties_and_duplicates_but_drops_null_keys_and_times(spark):
    latest_rows = [("a", 2, 1), ("a", 2, 1), ("a", 2, None)]
    readings_df = create_df(
        spark, READINGS_SCHEMA, *latest_rows, ("a", 1, 9), (None, 5, 9), ("b", None, 9)
    )
    assert collect_multiset(
        groups.latest_per_key(readings_df, ["key"], "time")
    ) == collect_multiset(latest_rows)


@pytest.mark.parametrize("use_windows", [False, True])
def test_first_last_per_key_returns_cross_product_of_ties(spark, use_windows):
    values = [
        ("a", 1, 10),
        ("a", 1, 10),
        ("a", 2, 0),
        ("a", 3, 30),
        ("a", 3, None),
        ("b", 7, 70),
    ]
    readings_df = create_df(
        spark, READINGS_SCHEMA, *values, ("a", None, 0), (None, 1, 0)
    )
    readings_df = groups.with_global_row_number(readings_df, readings_df.columns, "id")
    first_last_df = groups.first_last_per_key(
        readings_df, ["key"], "time", ["value"], "id", use_windows
    )
    tied_rows = [("a", 1, 10, 3, 30, 2), ("a", 1, 10, 3, None, 2)]
    assert collect_multiset(first_last_df) == collect_multiset(
        [*tied_rows, ("b", 7, 70, 7, 70, 1)]
    )


def test_share_of_total_can_be_negative_and_is_null_for_zero_total(spark):
    readings_df = create_df(
        spark, READINGS_SCHEMA, ("a", 1, 6), ("a", 2, -2), ("b", 3, 5), ("b", 4, -5)
    )
    shares_df = groups.share_of_total(readings_df, ["key"], "value", spread_by=["time"])
    assert collect_multiset(shares_df.select("total", "share")) == collect_multiset(
        [(4, 1.5), (4, -0.5), (0, None), (0, None)]
    )


def test_repeat_rows_drops_rows_with_null_or_non_positive_count(spark):
    counts_df = create_df(
        spark, "name string, n long", ("a", 2), ("b", 0), ("c", None), ("d", -1)
    )
    assert collect_multiset(groups.repeat_rows(counts_df, "n")) == collect_multiset(
        [("a", 1), ("a", 2)]
    )


def test_global_row_number_avoids_single_partition(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = groups.with_global_row_number(
            spark.range(200), [desc("id")], "place"
        )
    assert "SinglePartition" not in physical_plan(numbered_df)
    assert collect_multiset(numbered_df) == collect_multiset(
        [(value, 200 - value) for value in range(200)]
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    readings_df = create_df(
        spark, READINGS_SCHEMA, *((None, time, 5) for time in range(9)), ("a", 1, 1)
    )
    top_k_df = groups.top_k_per_group(readings_df, ["key"], [desc("value"), "time"], 2)
    assert "2, Partial" in physical_plan(top_k_df)
    assert collect_multiset(top_k_df) == collect_multiset(
        [(None, 0, 5, 1), (None, 1, 5, 2), ("a", 1, 1, 1)]
    )


def test_relational_division_counts_duplicate_and_unmatched_items_only_with_trust_pairs(
    spark,
):
    pairs_df = create_df(
        spark, "who int, item int", (1, 1), (1, 2), (2, 1), (2, 1), (3, 1), (3, 9)
    )
    items_df = create_df(spark, "item int", (1,), (2,))
    assert rows(groups.relational_division(pairs_df, "who", "item", items_df)) == [
        (1, 2)
    ]
    assert (
        groups.relational_division(
            pairs_df, "who", "item", items_df, trust_pairs=True
        ).count()
        == 3
    )
    assert (
        rows(groups.relational_division(pairs_df, "who", "item", items_df.limit(0)))
        == []
    )


def test_pivot_sum_distinguishes_empty_cell_from_zero_sum(spark):
    readings_df = create_df(
        spark, READINGS_SCHEMA, ("a", 1, 4), ("a", 1, -4), ("a", 9, 1), (None, 2, 3)
    )
    pivoted_df = pivot_sum(readings_df, "time", {1: "one", 2: "two"}, "value")
    assert physical_plan(pivoted_df).count("Exchange") == 1
    assert collect_multiset(pivoted_df) == collect_multiset(
        [("a", 0, None), (None, None, 3)]
    )


def test_parent_bucket_prefers_parent_id_over_node_id(spark):
    types_df = create_df(spark, "id int, parent int", (1, None), (2, 1), (7, 2), (8, 7))
    buckets_df = types_df.select(parent_bucket(col("id"), col("parent"), [1, 2]))
    assert rows(buckets_df) == [(1,), (1,), (2,), (None,)]


def test_with_ancestors_drops_rows_with_too_few_ancestors(spark):
    employees_df = create_df(
        spark, "id int, boss int", (1, None), (2, 1), (3, 2), (4, 4), (5, 99)
    )
    ancestors_df = with_ancestors(employees_df, "id", "boss", ["own", "up", "top"])
    assert collect_multiset(
        ancestors_df.select("own_id", "up_id", "top_id")
    ) == collect_multiset([(3, 2, 1), (4, 4, 4)])


def test_ancestry_follows_long_chains_and_traverses_cycles_once(spark):
    parents = {node: node - 1 for node in range(40)} | {
        50: 51,
        51: 52,
        52: 50,
        53: 50,
        60: 60,
    }
    expected = []
    for start in parents:
        chain, node = [], start
        while node in parents and node not in chain:
            chain.append(node)
            node = parents[node]
        expected += [(start, ancestor, depth) for depth, ancestor in enumerate(chain)]
    nodes_df = create_df(spark, "id int, parent int", *parents.items())
    assert collect_multiset(ancestry(nodes_df, "id", "parent")) == collect_multiset(
        expected
    )
