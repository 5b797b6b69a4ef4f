"""Per-group operators: totals and shares, first and last rows, top k, and relational division."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.joins import grid_join, skew_join
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.checkpoints import materialize
from tallyhouse.plans.hot_keys import join_small_lookup, find_self_join_hot_keys
from tallyhouse.plans.sizing import get_shuffle_partitions

_COPIES_PER_BLOCK = 10_000


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    probe: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-key aggregates to every row. Rows with a null key get nulls.

    Unlike a window over the key, this aggregates first and never sends a whole group to one task.
    """
    aggregated = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined = skew_join(rows, aggregated, keys, "left", spread_by=spread_by, probe=probe)
    return joined.select(*rows.columns, *aggregates)


def share_of_total(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    spread_by: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add each key's ``total`` and the row's ``share`` of it, which is null for a zero total."""
    with_total = with_group_aggregates(
        rows, keys, spread_by, probe, total=F.sum(value_col)
    )
    return with_total.withColumn("share", safe_divide(col(value_col), col("total")))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], time: str, source: DataFrame | None = None
) -> DataFrame:
    """Return the latest rows for each key, including ties. Null keys and times are excluded.

    If ``rows`` only deduplicates another DataFrame, pass that one as ``source``. The latest times
    and hot keys are then read from it, which avoids recomputing the deduplication.
    """
    source = rows if source is None else source
    latest_times = source.groupBy(*keys).agg(F.max(time).alias(time))
    latest_rows = skew_join(
        rows,
        latest_times,
        [*keys, time],
        "left_semi",
        spread_by=rows.columns,
        probe=source,
    )
    return latest_rows.select(*rows.columns)


def first_last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    row_id: str,
    use_windows: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return each key's earliest and latest rows as ``first_*`` and ``last_*`` columns.

    Ties for first are cross-joined with ties for last. Identical combinations are returned once,
    with their count in ``copies``; ``repeat_rows`` expands them. Null keys and times are excluded.

    By default the min and max times are aggregated and joined back, which suits a few large groups.
    With ``use_windows`` the rows are sorted instead, which suits many small groups. If given,
    ``probe`` is used for hot key detection as a cheaper proxy for ``rows``.
    """
    rows = rows.dropna(subset=[*keys, time]).select(*keys, time, *values, row_id)
    if use_windows:
        ordered = OrderedGroups.of(rows, keys, [row_id], probe)
        with_bounds = ordered.with_range("_first", "_last", col(time)).to_frame()
    else:
        bounds = {"_first": F.min(time), "_last": F.max(time)}
        with_bounds = with_group_aggregates(rows, keys, [row_id], probe, **bounds)
    boundary_rows = materialize(
        with_bounds.where(col(time).isin(col("_first"), col("_last")))
        .groupBy(*keys, time, *values, "_first", "_last")
        .count()
    )

    def select_rows(bound: str) -> DataFrame:
        columns = (
            col(name).alias(f"{bound}_{name}") for name in [time, *values, "count"]
        )
        return boundary_rows.where(col(time) == col(f"_{bound}")).select(
            *keys, *columns
        )

    first = select_rows("first")
    last = select_rows("last")
    hot_keys = find_self_join_hot_keys(boundary_rows, keys)
    pairs = (
        grid_join(first, last, keys, hot=hot_keys)
        if hot_keys
        else first.join(last, list(keys))
    )
    count_cols = "first_count", "last_count"
    return pairs.withColumn("copies", col(count_cols[0]) * col(count_cols[1])).drop(
        *count_cols
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based copy number.

    Rows with at most one block of copies are exploded without a shuffle. Larger counts, even
    billions, are split into blocks and distributed across all tasks. This puts ``rows`` in the
    query plan twice; if it is expensive to compute, use ``repeat_rows_with_shuffle``.
    """
    num_copies = col(count_col)
    single_block_rows = rows.where(num_copies.between(1, _COPIES_PER_BLOCK))
    exploded = single_block_rows.withColumn(
        count_col, explode(sequence(lit(1).cast("long"), num_copies))
    )
    return exploded.union(
        repeat_rows_with_shuffle(rows.where(num_copies > _COPIES_PER_BLOCK), count_col)
    )


def repeat_rows_with_shuffle(
    rows: DataFrame, count_col: str, order: Sequence[str] = ()
) -> DataFrame:
    """Like ``repeat_rows``, but evaluate the input once, at the cost of shuffling every row.

    If ``order`` is given, the same shuffle sorts the result at no extra cost. Only the blocks are
    sorted; they are exploded into copies afterwards.
    """
    num_copies = col(count_col)
    start = col("_start")
    block_starts = sequence(lit(1).cast("long"), num_copies, lit(_COPIES_PER_BLOCK))
    blocks = rows.where(num_copies > 0).withColumn("_start", explode(block_starts))
    if order:
        shuffled = blocks.orderBy(*order, start)
    else:
        shuffled = blocks.repartition(get_shuffle_partitions(rows), *blocks.columns)
    copy_numbers = sequence(start, least(start + _COPIES_PER_BLOCK - 1, num_copies))
    return shuffled.withColumn(count_col, explode(copy_numbers)).drop("_start")


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key, in ascending ``order``."""
    return (
        OrderedGroups.of(rows, keys, order)
        .with_running_total(output_col, lit(1))
        .to_frame()
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in ``order``, using range partitions and cumulative offsets."""
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries come from sampling, so materialize the partitions before reading them twice.
    partitioned = materialize(partitioned)
    sizes = partitioned.groupBy("_range").count().toArrow().sort_by("_range")
    preceding_counts = pc.subtract(pc.cumulative_sum(sizes["count"]), sizes["count"])
    offsets = sizes.select(["_range"]).append_column("_earlier", preceding_counts)
    local_row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    global_row_number = (col("_earlier") + local_row_number).alias(output_col)
    return join_small_lookup(partitioned, offsets, ["_range"]).select(
        *rows.columns, global_row_number
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key in ``order``, with a 1-based row number in ``place``.

    Spark limits each input partition to ``k`` rows per key before the shuffle, so large groups
    shuffle little data. This applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= k)


def relational_division(
    pairs: DataFrame,
    by: str,
    item_col: str,
    all_items: DataFrame,
    trust_pairs: bool = False,
) -> DataFrame:
    """Return the values of ``by`` that are paired with every ``item_col`` value in ``all_items``.

    ``all_items`` must list each item once. The result has columns ``by`` and ``item_count``. With
    ``trust_pairs``, the pairs are assumed to be unique and valid, and are only counted.
    """
    if not trust_pairs:
        distinct_pairs = pairs.select(by, item_col).distinct()
        valid_items = all_items.select(item_col)
        pairs = skew_join(
            distinct_pairs,
            valid_items,
            [item_col],
            "left_semi",
            spread_by=[by],
            probe=pairs,
        )
    total_items = all_items.agg(count("*")).scalar()
    counts = pairs.groupBy(by).agg(count("*").alias("item_count"))
    return counts.where(col("item_count") == total_items)
