"""Look up the history of the keys in a micro-batch without scanning all history.

A streaming aggregate emits a key's new value but not its previous one, and a late row may fall
anywhere in the key's history. Each batch is therefore stored as plain Parquet, sorted by key hash,
while an aggregate in Spark's state store indexes the days and batches in which each key had rows.
A new key requires no reads, and an existing key reads roughly one page per relevant batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    explode,
    inline,
    lit,
    shiftright,
    size,
    struct,
    to_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.plans.pruning import pruned_to
from tallyhouse.sources.schemas import ID, build_schema

# Parquet skips pages using the hash's min/max statistics, but always reads dictionary pages.
_PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
}
# Lookup hashes are bucketed by this many leading bits. The driver collects one range per bucket.
_SLOT_BITS = 14
# Parquet checks every page against every range, so cap the number of ranges pushed down.
_MAX_RANGES = 128


@dataclass(frozen=True)
class Journal:
    """Stores the history of ``stream`` under ``path``. ``keys`` and ``time`` must not hold nulls.

    State per key grows with its number of distinct days and batches, not with its row count.
    """

    stream: DataFrame
    keys: Sequence[str]
    time: str
    path: str

    def changes(self) -> DataFrame:
        """Return a stream of new rows and pointers to the earlier batches their keys need.

        Pass the result to a ``StreamingTableWriter``. Batches are identified by their timestamps,
        which Spark logs and reuses on replay.
        """
        batch_time = unix_micros(current_timestamp())
        timestamped = self.stream.withColumn("_batch", batch_time)
        index_entries = collect_set(struct(to_date(self.time).alias("day"), "_batch"))
        key_index = timestamped.groupBy(*self.keys).agg(index_entries.alias("visits"))

        new_days = F.filter("visits", lambda entry: entry["_batch"] == batch_time)[
            "day"
        ]
        old_entries = F.filter("visits", lambda entry: entry["_batch"] != batch_time)
        first_day = col("first")
        last_day = col("last")
        previous_day = array_max(
            F.filter(old_entries["day"], lambda day: day < first_day)
        )
        next_day = array_min(F.filter(old_entries["day"], lambda day: day > last_day))
        required_batches = F.filter(
            old_entries, lambda entry: entry["day"].between(first_day, last_day)
        )["_batch"]

        existing_keys = _explode_days(
            key_index.where(size(old_entries) > 0),
            array_min(new_days),
            array_max(new_days),
        )
        lookup_ranges = _explode_days(
            existing_keys,
            coalesce(previous_day, first_day),
            coalesce(next_day, last_day),
        )
        pointers = lookup_ranges.select(
            *self.keys, explode(array_distinct(required_batches)).alias("_needs")
        )
        return timestamped.unionByName(pointers, allowMissingColumns=True)

    def record(self, changes: DataFrame) -> DataFrame:
        """Append a materialized batch of ``changes`` and return its rows with their history.

        ``is_new`` marks the batch's own rows. For each key, history is complete from the last day
        with data before its new rows to the first such day after them. The result may include other
        historical rows and duplicates of any row, so recording a batch again after a crash is safe.
        """
        new_rows = changes.dropna(subset="_batch").select(*self.stream.columns)
        batch_time, required_batches = changes.agg(
            F.max("_batch"), collect_set("_needs")
        ).first()
        if batch_time is not None:
            hashed = new_rows.distinct().withColumn("_hash", self._hash)
            clustered = hashed.repartitionByRange(
                "_hash", *new_rows.columns
            ).sortWithinPartitions("_hash")
            clustered.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
                f"{self.path}/{batch_time}", mode="append"
            )
        flagged_rows = new_rows.withColumn("is_new", lit(True))
        if not required_batches:
            return flagged_rows
        history = self._read(
            required_batches, changes.dropna(subset="_needs").select(*self.keys)
        )
        return flagged_rows.union(history.withColumn("is_new", lit(False)))

    @property
    def _hash(self) -> Column:
        return xxhash64(*self.keys)

    def _read(self, batch_times: Sequence[int], keys_df: DataFrame) -> DataFrame:
        ranges = get_covering_ranges(keys_df, self._hash)
        schema = StructType([*self.stream.schema, *build_schema(_hash=ID)])
        batch_paths = (f"{self.path}/{batch_time}" for batch_time in batch_times)
        history = keys_df.sparkSession.read.schema(schema).parquet(*batch_paths)
        return pruned_to(history.where(_build_range_predicate(ranges)), keys_df).select(
            *self.stream.columns
        )


def get_covering_ranges(df: DataFrame, hash_col: Column) -> list[tuple[int, int]]:
    """Return a bounded number of ascending, inclusive ranges covering every ``hash_col`` value.

    Ranges are split at the largest gaps, so a small set of hashes gets one exact range per hash.
    """
    buckets = df.groupBy(shiftright(hash_col, 64 - _SLOT_BITS)).agg(
        F.min(hash_col), F.max(hash_col)
    )
    bounds = sorted(row[1:] for row in buckets.collect())
    gaps = {i: bounds[i][0] - bounds[i - 1][1] for i in range(1, len(bounds))}
    split_points = sorted(
        {0, *nlargest(_MAX_RANGES - 1, gaps, key=gaps.get), len(bounds)}
    )
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_points)
    ]


def _explode_days(df: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    # A generator makes Spark evaluate both bounds once per row instead of once per index entry.
    bounds = struct(first_day.alias("first"), last_day.alias("last"))
    return df.select(*df.drop("first", "last").columns, inline(array(bounds)))


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a binary search predicate over ascending hash ranges that supports Parquet pushdown."""
    middle = len(ranges) // 2
    if not middle:
        return "_hash >= {}L AND _hash <= {}L".format(*ranges[0])
    lower = _build_range_predicate(ranges[:middle])
    upper = _build_range_predicate(ranges[middle:])
    pivot = ranges[middle][0]
    return f"(_hash < {pivot}L AND {lower} OR _hash >= {pivot}L AND {upper})"
