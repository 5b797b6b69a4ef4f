"""Fingerprint batches by content, and split a table's history into incremental batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import to_microseconds
from tallyhouse.plans.checkpoints import ScratchSpace
from tallyhouse.sources.stored import Batch, BatchConflictError, StoredTable


class LateDataError(BatchConflictError):
    """Raised when new rows predate rows already merged and would be applied out of order."""

    def __init__(self, path: str, late_batch: str, merged_batch: str) -> None:
        hint = "build the table in a new folder"
        ValueError.__init__(
            self,
            f"{late_batch} has new rows from before {path} took {merged_batch}; {hint}",
        )


class ObservedBatch:
    """A substitute for a ``Batch`` that is new to its table, fingerprinted during the write."""

    sequence = 0

    def __init__(self, name: str, rows: DataFrame) -> None:
        self.name, self._observation = name, Observation()
        self.rows = rows.observe(
            self._observation, _fingerprint(rows).alias("fingerprint")
        )

    @property
    def fingerprint(self) -> str:
        """The content fingerprint, available once ``rows`` has been written."""
        return self._observation.get["fingerprint"]


def batch_of(name: str, *inputs: DataFrame) -> Batch:
    """Create a batch with a fingerprint of its inputs that is independent of row order."""
    fingerprints = (df.agg(_fingerprint(df)).first()[0] for df in inputs)
    return Batch(name, fingerprint=" ".join(fingerprints))


def prepare_batch(
    table: StoredTable, name: str, rows: DataFrame
) -> tuple[DataFrame, Batch | ObservedBatch]:
    """Return the rows to write and their batch. Only an existing batch name needs an extra scan.

    The returned DataFrame must be used only for a single write with no further shuffle. This
    ensures that Spark observes each row exactly once, even if tasks are retried.
    """
    if name in table.batches():
        return rows, batch_of(name, rows)
    batch = ObservedBatch(name, rows)
    return batch.rows, batch


def iter_unmerged_years(
    rows: DataFrame,
    table: StoredTable,
    time: str,
    row_id: str,
    summarize: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Iterator[tuple[Batch, DataFrame]]:
    """Yield each year's batch and the rows not yet merged into ``table``, oldest year first.

    Each batch records a high-water mark of (``time``, ``row_id``), so a partially merged year
    resumes after that point. If the rows up to the mark have changed since they were merged, or a
    new row in any year precedes the table's last merged row, ``BatchConflictError`` is raised
    before anything is yielded.

    ``summarize`` can aggregate the rows, which include a ``year`` column, before they are split by
    year. The yielded DataFrames are readable only until the iteration ends.
    """
    position = array(to_microseconds(time), row_id)
    name = concat(lit("year "), F.year(time).cast("string"))
    merged_batches = table.batches()
    is_merged = lit(False)
    for batch in merged_batches.values():
        is_merged |= (name == batch.name) & (
            position <= lit(batch.sequence).cast("array<long>")
        )
    min_new_position = F.min(when(~is_merged, position))
    year_stats = rows.groupBy(F.year(time).alias("year"), name).agg(
        min_new_position,
        F.max(position),
        _fingerprint(rows),
        _fingerprint(rows, among=is_merged),
    )
    pending = {}
    latest_batch = max(
        merged_batches.values(), key=lambda batch: batch.sequence, default=None
    )
    for (
        year,
        batch_name,
        min_new_pos,
        max_pos,
        fingerprint,
        merged_fingerprint,
    ) in sorted(year_stats.collect()):
        if (
            batch_name in merged_batches
            and merged_fingerprint != merged_batches[batch_name].fingerprint
        ):
            raise BatchConflictError(table.path, batch_name)
        if min_new_pos and latest_batch and min_new_pos <= latest_batch.sequence:
            raise LateDataError(table.path, batch_name, latest_batch.name)
        if fingerprint != merged_fingerprint:
            pending[str(year)] = Batch(batch_name, max_pos, fingerprint)
    if pending:
        with ScratchSpace(rows.sparkSession) as scratch:
            new_rows = rows.where(~is_merged).withColumn("year", F.year(time))
            rows_by_year = scratch.save_split(summarize(new_rows), "year")
            yield from ((batch, rows_by_year[year]) for year, batch in pending.items())


def _fingerprint(rows: DataFrame, among: Column | bool = True) -> Column:
    """Build an aggregate of the row count and sum of row hashes, over rows matching ``among``."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = when(lit(among), xxhash64(*rows.columns, *map(isnull, rows.columns)))
    return concat_ws(":", count_if(lit(among)), F.sum(row_hash.cast("decimal(28,0)")))
