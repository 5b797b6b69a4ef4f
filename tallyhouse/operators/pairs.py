"""Exact co-occurrence counts for item pairs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, when

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.joins import grid_join, skew_join
from tallyhouse.plans.checkpoints import materialize
from tallyhouse.plans.hot_keys import (
    HotKeys,
    find_self_join_hot_keys,
    top_keys_by_pair_count,
)
from tallyhouse.plans.sizing import get_shuffle_partitions

PairMeasure = Callable[[Column, Column], Column]

# Items seen at most this often per task repeat too few pairs to benefit from partial aggregation.
_RARE_ITEMS_PER_TASK = 8
# Minimum number of pairs that justifies the overhead of a separate task.
_MIN_PAIRS_PER_TASK = 100_000


def co_occurrences(
    members_df: DataFrame,
    group_col: str,
    item_col: str,
    min_shared: int,
    value: Column | None = None,
    measures: Mapping[str, PairMeasure] | None = None,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_shared`` groups.

    ``members_df`` must have one row per group and item, without nulls. The result counts the groups
    with both items in ``shared``, and those with each in ``groups_a`` and ``groups_b``. Each entry
    of ``measures`` adds the sum of a function of the items' ``value`` over the shared groups.

    Pair generation is quadratic in group size, so three exact optimizations limit the cost:

    * Items in fewer than ``min_shared`` groups cannot qualify and are pruned.
    * The ``min_shared - 1`` largest groups are excluded from the self-join. A qualifying pair must
      also occur in another group, so it is generated there and only looked up in the excluded ones.
    * The remaining large groups are split across many tasks.

    Partial sums of ``measures`` take more space than the two values, so they only help for pairs
    that repeat within a task. Only pairs of two common items are aggregated before the shuffle.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    measures = measures or {}
    members_df = members_df.select(
        col(group_col).alias("group"),
        col(item_col).alias("item"),
        (lit(1) if value is None else value).alias("value"),
    )
    frequent_items_df = (
        members_df.groupBy("item").count().where(col("count") >= min_shared)
    )
    filtered_df = skew_join(
        members_df, frequent_items_df, ["item"], spread_by=["group"]
    )
    members_df = materialize(filtered_df.select(*members_df.columns, "count"))

    excluded_groups = top_keys_by_pair_count(members_df, "group", min_shared - 1)
    included_df = members_df.where(~col("group").isin(excluded_groups))
    hot_groups = (
        find_self_join_hot_keys(included_df, ["group"])
        if len(excluded_groups) == min_shared - 1
        else None
    )

    if measures:
        is_rare = col("count") <= _RARE_ITEMS_PER_TASK * get_shuffle_partitions(
            members_df
        )
        rare_pairs_df = _aggregate_rare_pairs(
            included_df, is_rare, hot_groups, measures
        )
        pairs_df = _aggregate_pairs(
            included_df.where(~is_rare), hot_groups, measures
        ).unionByName(rare_pairs_df)
    else:
        pairs_df = _aggregate_pairs(included_df, hot_groups, measures)
    if excluded_groups:
        pairs_df = _add_excluded_group_totals(
            pairs_df, members_df, excluded_groups, measures
        )
    return pairs_df.where(col("shared") >= min_shared)


def _aggregate_pairs(
    members_df: DataFrame,
    hot_groups: HotKeys | None,
    measures: Mapping[str, PairMeasure],
) -> DataFrame:
    """Compute totals for all item pairs, using map-side partial aggregation."""
    joined_df = grid_join(
        _rename_for_side(members_df, "a"),
        _rename_for_side(members_df, "b"),
        ["group"],
        hot=hot_groups,
    )
    ordered_pairs_df = joined_df.where(col("item_a") < col("item_b"))
    return ordered_pairs_df.groupBy("item_a", "item_b").agg(*_pair_aggregates(measures))


def _aggregate_rare_pairs(
    members_df: DataFrame,
    is_rare: Column,
    hot_groups: HotKeys | None,
    measures: Mapping[str, PairMeasure],
) -> DataFrame:
    """Compute totals for pairs containing a rare item, aggregating only after the shuffle.

    Pairs are partitioned by their rarer item, so frequent items do not cause skew.
    """
    is_ascending = col("item_a") < col("item_b")
    groups_a = col("groups_a")
    groups_b = col("groups_b")
    left_df = _rename_for_side(members_df.where(is_rare), "a")
    right_df = _rename_for_side(members_df, "b")
    joined_df = (
        grid_join(left_df, right_df, ["group"], hot=hot_groups)
        .where((groups_a < groups_b) | ((groups_a == groups_b) & is_ascending))
        .repartition(_rare_pair_partition_count(members_df, is_rare), "item_a")
        .withColumn("rarer", col("item_a"))
    )
    ordered_pair_cols = {
        prefix
        + side: when(is_ascending, col(prefix + side)).otherwise(
            col(prefix + other_side)
        )
        for prefix in ("item_", "", "groups_")
        for side, other_side in ("ab", "ba")
    }
    grouped_pairs = joined_df.withColumns(ordered_pair_cols).groupBy(
        "rarer", "item_a", "item_b"
    )
    return grouped_pairs.agg(*_pair_aggregates(measures)).drop("rarer")


def _rare_pair_partition_count(members_df: DataFrame, is_rare: Column) -> int:
    """Return up to 3x the shuffle partition count, as each holds both partial and final totals."""
    rare_count = count_if(is_rare)
    group_size = count("*")
    pair_counts_df = members_df.groupBy("group").agg(
        (rare_count * (group_size - (rare_count + 1) / 2)).alias("pairs")
    )
    num_pairs = int(pair_counts_df.agg(zero_if_null(F.sum("pairs"))).first()[0])
    return min(
        3 * get_shuffle_partitions(members_df), num_pairs // _MIN_PAIRS_PER_TASK + 1
    )


def _rename_for_side(members_df: DataFrame, side: str) -> DataFrame:
    return members_df.toDF("group", f"item_{side}", side, f"groups_{side}")


def _pair_aggregates(measures: Mapping[str, PairMeasure]) -> list[Column]:
    counts = (F.max(name).alias(name) for name in ("groups_a", "groups_b"))
    totals = (
        F.sum(measure(col("a"), col("b"))).alias(name)
        for name, measure in measures.items()
    )
    return [count("*").alias("shared"), *counts, *totals]


def _add_excluded_group_totals(
    pairs_df: DataFrame,
    members_df: DataFrame,
    excluded_groups: Sequence,
    measures: Mapping[str, PairMeasure],
) -> DataFrame:
    """Add the contribution of the groups excluded from the self-join to each pair's totals."""
    group_values = (
        F.max(when(col("group") == key, col("value"))) for key in excluded_groups
    )
    item_values_df = (
        members_df.where(col("group").isin(excluded_groups))
        .groupBy("item")
        .agg(array(*group_values))
    )
    item_values_df = materialize(item_values_df)
    value_pairs = [
        (col("a")[index], col("b")[index]) for index in range(len(excluded_groups))
    ]

    def sum_measure(measure: PairMeasure) -> Column:
        return sum(
            zero_if_null(when(a.isNotNull() & b.isNotNull(), measure(a, b)))
            for a, b in value_pairs
        )

    all_measures = {"shared": lambda a, b: lit(1), **measures}
    return (
        pairs_df.join(item_values_df.toDF("item_a", "a"), "item_a", "left")
        .join(item_values_df.toDF("item_b", "b"), "item_b", "left")
        .withColumns(
            {
                name: col(name) + sum_measure(measure)
                for name, measure in all_measures.items()
            }
        )
        .select(*pairs_df.columns)
    )
