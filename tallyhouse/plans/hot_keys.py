"""Detect hot keys, which carry too much work for a single task.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, so it cannot help a join with an aggregate, an exploding join, or any window. Operators use
this module to decide which keys to split and how many splits each needs. This affects only
partitioning, never the result.

A key is hot if its workload exceeds a quarter of an average shuffle partition's. There are
therefore at most four hot keys per partition regardless of table size, so the list is safe to
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, greatest, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.plans.sizing import estimate_size_bytes, get_shuffle_partitions

# A key with fewer rows than this fits in one task, regardless of its share of the data.
MIN_ROWS_SETTING = "spark.tallyhouse.hotKey.minRows"
DEFAULT_MIN_ROWS = 50_000

NUM_SPLITS_COLUMN = "_pieces"
_SPLITS_PER_PARTITION = 4
# Enough samples to estimate a split's size to within about 15%.
SAMPLES_PER_SPLIT = 50
# Used to rule out tiny inputs from their size estimate, without a scan.
_MIN_BYTES_PER_ROW = 4
# Join pairs are built in memory; this many cost about as much as shuffling one row.
_PAIRS_PER_ROW = 20


@dataclass(frozen=True)
class HotKeys:
    """Hot key ``values`` by descending workload, and the number of splits (``pieces``) for each."""

    values: pa.Table
    pieces: Sequence[int]
    piece_size: float

    @property
    def keys(self) -> list[str]:
        """The names of the key columns."""
        return self.values.column_names

    def tag(self, rows: DataFrame) -> DataFrame:
        """Add ``NUM_SPLITS_COLUMN``, which is null for rows whose key is not hot."""
        return join_small_lookup(
            rows, self.values.append_column(NUM_SPLITS_COLUMN, [self.pieces]), self.keys
        )


def join_small_lookup(
    rows: DataFrame, lookup: pa.Table, keys: Sequence[str]
) -> DataFrame:
    """Add a small lookup table's non-key columns with a null-safe broadcast left join."""
    aliases = {key: f"_hot_{key}" for key in keys}
    # By default, Spark would interpret naive timestamps as instants in the session time zone.
    schema = from_arrow_schema(lookup.schema, prefer_timestamp_ntz=True)
    lookup_df = rows.sparkSession.createDataFrame(lookup, schema).withColumnsRenamed(
        aliases
    )

    def build_join_condition(key: str) -> Column:
        # Plain equality is much faster, so use null-safe equality only if the lookup has a null key.
        left_key = col(key)
        right_key = col(aliases[key])
        return (
            left_key.eqNullSafe(right_key)
            if lookup[key].null_count
            else left_key == right_key
        )

    joined = rows.join(
        broadcast(lookup_df), [build_join_condition(key) for key in keys], "left"
    )
    return joined.drop(*aliases.values())


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find keys with too many rows, including null keys, by sampling the key columns in one pass."""
    min_rows = _get_min_rows(rows)
    key_values = rows.select(*keys)
    if estimate_size_bytes(key_values) < min_rows * _MIN_BYTES_PER_ROW:
        return None
    fraction = min(1.0, SAMPLES_PER_SPLIT / min_rows)
    return _heaviest(
        key_values.sample(fraction, seed=1), keys, count("*") / fraction, min_rows
    )


def find_self_join_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find keys that produce too many pairs in a self-join."""
    return _heaviest(rows, keys, _squared_count(), _get_min_rows(rows) * _PAIRS_PER_ROW)


def find_join_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> HotKeys | None:
    """Find join keys with too many input rows or too many output pairs."""
    left_keys = left.select(*keys, lit(True).alias("_is_left"))
    all_keys = left_keys.union(right.select(*keys, lit(False)))
    pair_count = count_if("_is_left").cast("double") * count_if(~col("_is_left"))
    work = pair_count + count("*") * _PAIRS_PER_ROW
    return _heaviest(all_keys, keys, work, _get_min_rows(left) * _PAIRS_PER_ROW)


def top_keys_by_pair_count(
    rows: DataFrame, key: str, limit: int, pair_count: Column | None = None
) -> list:
    """Return the top ``limit`` values of ``key`` by ``pair_count``, of those too large for one task.

    ``pair_count`` is an aggregate expression that defaults to the squared row count. The threshold
    is absolute rather than relative, so one dominant group does not mask other oversized groups.
    """
    largest_groups = (
        rows.groupBy(key)
        .agg((_squared_count() if pair_count is None else pair_count).alias("_work"))
        .where(col("_work") > _get_min_rows(rows) * _PAIRS_PER_ROW)
        .orderBy(desc("_work"))
        .limit(limit)
    )
    return [group[key] for group in largest_groups.collect()]


def _squared_count() -> Column:
    return F.pow(count("*"), 2)


def _get_min_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def _heaviest(
    rows: DataFrame, keys: Sequence[str], work: Column, min_work: int
) -> HotKeys | None:
    workloads = rows.groupBy(*keys).agg(work.alias("_work"))
    even_split_size = F.sum("_work") / (
        _SPLITS_PER_PARTITION * get_shuffle_partitions(rows)
    )
    split_size_expr = workloads.agg(greatest(even_split_size, lit(min_work))).scalar()
    hot_keys = (
        workloads.withColumn("_piece_size", split_size_expr)
        .where(col("_work") > col("_piece_size"))
        .toArrow()
        .sort_by([("_work", "descending")])
    )
    if not hot_keys.num_rows:
        return None
    split_size = hot_keys["_piece_size"][0].as_py()
    split_counts = [
        ceil(workload / split_size) for workload in hot_keys["_work"].to_pylist()
    ]
    return HotKeys(hot_keys.select(keys), split_counts, split_size)
