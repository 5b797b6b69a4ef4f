"""Salted equi-joins that distribute hot keys across many tasks.

Rows with a hot key are salted with a hash of ``spread_by``, columns that vary within the key, and
the matching rows on the other side are replicated once per salt. Other keys are unaffected. A hash,
unlike a random salt, is deterministic, so a row goes to the same partition when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from tallyhouse.plans.hot_keys import NUM_SPLITS_COLUMN, HotKeys, find_hot_keys
from tallyhouse.plans.sizing import (
    choose_partition_count,
    get_shuffle_partitions,
    will_broadcast,
)

_SALT = "_salt"
_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return ``rows.join(lookup_df, keys, how)``, salting any skewed join keys in ``rows``.

    Unless the lookup is small enough to broadcast, hot keys are detected eagerly: in ``rows``, or
    in ``probe`` if given, which should have a similar key distribution and be cheaper to read.
    """
    hot = (
        None
        if will_broadcast(lookup_df)
        else find_hot_keys(rows if probe is None else probe, keys)
    )
    return salted_join(rows, lookup_df, keys, how, spread_by=spread_by, hot=hot)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None,
) -> DataFrame:
    """Perform a ``skew_join`` with precomputed ``hot`` keys."""
    if how not in _SALTABLE_JOINS:
        raise ValueError(f"a {how} join cannot be salted; use one of {_SALTABLE_JOINS}")
    if hot is None:
        return rows.join(lookup_df, list(keys), how)
    salted_df = _add_salt(rows, hot, spread_by)
    return salted_df.join(
        _replicate_per_salt(lookup_df, hot), [*keys, _SALT], how
    ).drop(_SALT)


class CachedSaltedJoin:
    """A DataFrame that is salted, repartitioned and cached once for reuse across lookup joins.

    Each join then shuffles only its lookup. The cache is released when the ``with`` block ends.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], *, spread_by: Sequence[str]
    ) -> None:
        self._hot = find_hot_keys(rows, keys)
        self._on = [*keys, _SALT] if self._hot else list(keys)
        salted_df = _add_salt(rows, self._hot, spread_by) if self._hot else rows
        partitioned_df = salted_df.repartition(choose_partition_count(rows), *self._on)
        self._rows = partitioned_df.sortWithinPartitions(*self._on)

    def __enter__(self) -> CachedSaltedJoin:
        # The planner only knows a cache's partitioning once it has been materialized.
        self._rows.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows.unpersist()

    def left_join(self, lookup_df: DataFrame) -> DataFrame:
        """Left join the cached rows with ``lookup_df``."""
        lookup_df = (
            _replicate_per_salt(lookup_df, self._hot) if self._hot else lookup_df
        )
        return self._rows.join(lookup_df, self._on, "left").drop(_SALT)


def grid_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], *, hot: HotKeys | None
) -> DataFrame:
    """Inner join two DataFrames that both have many distinct rows per key.

    Each ``hot`` key is salted over a square grid. Left records are replicated across one grid row
    and right records across one grid column, so every pair matches once and each cell stays small.

    Spark sizes tasks by their input, which is a poor estimate of the work here. Both sides therefore
    use a fixed partition count, which adaptive query execution (AQE) does not coalesce.
    """
    join_keys = list(keys)
    num_partitions = get_shuffle_partitions(left_df)
    if hot is not None:
        grid_width = ceil(sqrt(_pieces()))

        def add_grid_salts(
            df: DataFrame, hashed_col: str, exploded_col: str
        ) -> DataFrame:
            salted_df = hot.tag(df).withColumn(
                hashed_col, _hash_salt(df.columns, grid_width)
            )
            return salted_df.withColumn(exploded_col, _explode_salts(grid_width)).drop(
                NUM_SPLITS_COLUMN
            )

        left_df = add_grid_salts(left_df, "_line", "_column")
        right_df = add_grid_salts(right_df, "_column", "_line")
        join_keys += ["_line", "_column"]
    return (
        left_df.repartition(num_partitions, *join_keys)
        .join(right_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .drop("_line", "_column")
    )


def _add_salt(rows: DataFrame, hot: HotKeys, spread_by: Sequence[str]) -> DataFrame:
    return (
        hot.tag(rows)
        .withColumn(_SALT, _hash_salt(spread_by, _pieces()))
        .drop(NUM_SPLITS_COLUMN)
    )


def _replicate_per_salt(lookup_df: DataFrame, hot: HotKeys) -> DataFrame:
    return (
        hot.tag(lookup_df)
        .withColumn(_SALT, _explode_salts(_pieces()))
        .drop(NUM_SPLITS_COLUMN)
    )


def _pieces() -> Column:
    return coalesce(NUM_SPLITS_COLUMN, lit(1))


def _hash_salt(spread_by: Sequence[str], num_salts: Column) -> Column:
    return pmod(xxhash64(*spread_by), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))
