"""Skew-resistant window functions that split hot keys across tasks.

A plain window sorts all rows of a key in one task. Here a hot key is range-partitioned into slices
by its sort order. The window runs on each slice independently, and state needed from other slices
(the running total, the previous row) comes from a carry table with one row per slice. There are
only a few slices per shuffle partition, so that table is broadcast and the rows are still shuffled
once. Without hot keys, the plan is the same as for a plain window.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    cume_dist,
    lag,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tallyhouse.functions.numbers import add_ignoring_nulls
from tallyhouse.plans.hot_keys import (
    SAMPLES_PER_SPLIT,
    NUM_SPLITS_COLUMN,
    HotKeys,
    join_small_lookup,
    find_hot_keys,
)

_SLICE = "_slice"
_FIRST_SLICE = "_first_slice"
_CARRY = "_carry"


@dataclasses.dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, nulls first.

    ``order`` must be unique within each key. Chain the calculations, then call ``to_frame`` to get
    the result::

        OrderedGroups.of(df, ["account"], ["day", "id"])
            .with_running_total("balance", F.col("amount"))
            .to_frame()
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        probe: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group rows by key. Slices are planned from ``probe``, a cheaper proxy for ``df``, if given."""
        probe = df if probe is None else probe
        hot = find_hot_keys(probe, keys)
        return cls(
            df if hot is None else _with_slices(df, probe, hot, order), keys, order, hot
        )

    @property
    def sliced(self) -> bool:
        """Whether any key is ``hot``, and therefore split into slices."""
        return self.hot is not None

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with the added columns, dropping the internal slice columns."""
        return self.rows.drop(_SLICE, _FIRST_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``; later calculations see only the matching rows."""
        return dataclasses.replace(self, rows=self.rows.where(condition))

    def narrowed(self, filter_func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Filter rows with ``filter_func``, which must preserve all columns. Slices are unchanged."""
        return dataclasses.replace(self, rows=filter_func(self.rows))

    def distinct_if_hot(self) -> OrderedGroups:
        """Deduplicate rows if any key is hot, since duplicates could overflow a slice.

        Use only when duplicates do not affect the result.
        """
        return (
            dataclasses.replace(self, rows=self.rows.distinct())
            if self.sliced
            else self
        )

    def with_running_total(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of ``value`` up to and including each row."""
        local_sum = F.sum(value).over(self._so_far())
        carried = F.sum(_CARRY).over(self._slices_before())
        # Adding decimals widens them, but the type must not depend on whether a key was hot.
        total = add_ignoring_nulls(col(name), col(_CARRY)).cast(
            self.rows.select(local_sum).schema[0].dataType
        )
        return self._add(name, local_sum, F.sum(value), carried, total)

    def with_last_known(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` up to and including each row (forward fill)."""
        local_last = last(value, ignorenulls=True).over(self._so_far())
        summary = max_by(value, when(value.isNotNull(), struct(*self.order)))
        carried = last(_CARRY, ignorenulls=True).over(self._slices_before())
        return self._add(name, local_last, summary, carried, coalesce(name, _CARRY))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value`` (lag); null on a key's first row."""
        return self._with_neighbour(name, value, 1)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value`` (lead); null on a key's last row."""
        return self._with_neighbour(name, value, -1)

    def with_range(self, min_name: str, max_name: str, value: Column) -> OrderedGroups:
        """Add the minimum and maximum of ``value`` over all rows of the key."""

        def min_max_over(low: Column, high: Column, window: WindowSpec) -> Column:
            unbounded_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return array(
                F.min(low).over(unbounded_window), F.max(high).over(unbounded_window)
            )

        groups = self._add(
            min_name,
            own=min_max_over(value, value, self._window()),
            summary=array(F.min(value), F.max(value)),
            carried=min_max_over(col(_CARRY)[0], col(_CARRY)[1], self._slices()),
            result=coalesce(_CARRY, min_name),
        )
        bounds = {min_name: col(min_name)[0], max_name: col(min_name)[1]}
        return dataclasses.replace(self, rows=groups.rows.withColumns(bounds))

    def _with_neighbour(
        self, name: str, value: Column, lag_offset: int
    ) -> OrderedGroups:
        if not self.sliced:
            lagged_value = lag(value, lag_offset).over(self._window())
            return dataclasses.replace(
                self, rows=self.rows.withColumn(name, lagged_value)
            )
        # Wrap in a struct to distinguish an adjacent row's null value from a slice boundary.
        value_struct = struct(value.alias("value"))
        boundary_agg = max_by if lag_offset > 0 else min_by
        return self._add(
            name,
            own=lag(value_struct, lag_offset).over(self._window()),
            summary=boundary_agg(value_struct, struct(*self.order)),
            carried=lag(_CARRY, lag_offset).over(self._slices()),
            result=coalesce(name, _CARRY)["value"],
        )

    def _add(
        self, name: str, own: Column, summary: Column, carried: Column, result: Column
    ) -> OrderedGroups:
        """Add the window expression ``own`` and, for sliced keys, correct it across slices.

        ``summary`` aggregates one slice, ``carried`` is a window over those summaries, and
        ``result`` combines a row's slice-local value with its slice's carry value.
        """
        df = self.rows.withColumn(name, own)
        if self.sliced:
            carry_df = (
                self.rows.where(col(_FIRST_SLICE).isNotNull())
                .groupBy(_FIRST_SLICE, _SLICE)
                .agg(summary.alias(_CARRY))
                .select(_SLICE, carried.alias(_CARRY))
            )
            df = df.join(broadcast(carry_df), _SLICE, "left")
            df = df.withColumn(name, result).drop(_CARRY)
        return dataclasses.replace(self, rows=df)

    def _window(self) -> WindowSpec:
        partition_cols = [*self.keys, _SLICE] if self.sliced else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _so_far(self) -> WindowSpec:
        return self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(_FIRST_SLICE).orderBy(_SLICE)

    def _slices_before(self) -> WindowSpec:
        return self._slices().rowsBetween(Window.unboundedPreceding, -1)


def _with_slices(
    df: DataFrame, probe: DataFrame, hot: HotKeys, order: Sequence[str]
) -> DataFrame:
    """Assign slice IDs to hot-key rows, increasing with ``order`` per key. Other rows get null."""
    boundaries = _compute_slice_boundaries(probe, hot, order)
    max_boundaries = max(hot.pieces)
    first_slice_ids = pa.array(
        [index * (max_boundaries + 1) for index in range(len(boundaries))], pa.int64()
    )
    df = join_small_lookup(
        df, boundaries.append_column(_FIRST_SLICE, first_slice_ids), hot.keys
    )
    # Binary search for the number of boundaries at or before the row. Never filter on its result:
    # the optimizer would push the filter down by inlining every step into the next.
    df = df.withColumn(_SLICE, lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        next_index = col(_SLICE) + 2**power
        boundary_reached = try_element_at("_cuts", next_index) <= struct(*order)
        df = df.withColumn(
            _SLICE, when(boundary_reached, next_index).otherwise(col(_SLICE))
        )
    return df.withColumn(_SLICE, col(_FIRST_SLICE) + col(_SLICE)).drop("_cuts")


def _compute_slice_boundaries(
    probe: DataFrame, hot: HotKeys, order: Sequence[str]
) -> pa.Table:
    """Return the sorted lower bounds of each hot key's slices.

    The bounds are quantiles of a sample of a few dozen rows per slice, so slices are balanced even
    when most of a key's rows share a date or timestamp. They are collected to the driver and used
    as constants, since every use of the slices, and every task retry, must see the same bounds.
    """
    key_window = Window.partitionBy(*hot.keys).orderBy("_cut")
    return (
        hot.tag(probe.sample(min(1.0, SAMPLES_PER_SPLIT / hot.piece_size), seed=2))
        .where(col(NUM_SPLITS_COLUMN).isNotNull())
        .select(*hot.keys, struct(*order).alias("_cut"), NUM_SPLITS_COLUMN)
        .withColumn(_SLICE, ceil(cume_dist().over(key_window) * col(NUM_SPLITS_COLUMN)))
        .groupBy(*hot.keys, _SLICE)
        .agg(F.min("_cut").alias("_cut"))
        .groupBy(*hot.keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        .toArrow()
    )


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_id: str,
) -> DataFrame:
    """Join each row to the latest ``history_df`` entry for its keys, at or before its ``time_col``.

    ``history_df`` contains the keys, ``time_col`` and the columns to add, with at most one entry
    per key and time. Unmatched rows get nulls. Both sides are unioned and forward filled, so the
    cost scales with the sum of their sizes rather than the product.
    """
    join_cols = [*keys, time_col]
    value_cols = [name for name in history_df.columns if name not in join_cols]
    entries_df = history_df.dropna(subset=join_cols).select(
        *join_cols, struct(*value_cols).alias("_entry"), lit(False).alias("_is_row")
    )
    combined_df = df.withColumn("_is_row", lit(True)).unionByName(
        entries_df, allowMissingColumns=True
    )
    return (
        OrderedGroups.of(combined_df, keys, [time_col, "_is_row", row_id])
        .with_last_known("_in_force", col("_entry"))
        .to_frame()
        .where("_is_row")
        .select(*df.columns, "_in_force.*")
    )
