"""UPDATE and DELETE as DataFrame transformations that return a table's new state.

As in SQL, a condition matches a row only when it is true; false and null leave the row unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.stored import Batch, StoredTable


def update_where(
    rows: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None
) -> DataFrame:
    """Update columns on the rows that match ``condition``, or on all rows if it is omitted.

    Each new value is computed from the original row and cast to the type of its column.
    """
    unknown_columns = sorted(set(assignments) - set(rows.columns))
    if unknown_columns:
        raise ValueError(
            f"cannot update the unknown columns {', '.join(unknown_columns)}"
        )
    should_update = lit(True) if condition is None else condition
    return rows.withColumns(
        {
            name: when(should_update, value.cast(rows.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Update columns of ``target`` from the ``source`` row with the same join keys.

    The assignments are expressions over the source. A null from a matched row overwrites the target
    value, unmatched rows are unchanged, and the row count is preserved. Evaluating the result fails
    if multiple source rows match one target row.
    """
    new_values = source.groupBy(*keys).agg(
        count("*").alias("_matches"),
        *(first(value).alias(f"_new_{name}") for name, value in assignments.items()),
    )
    error_message = concat(lit("several source rows match "), to_json(struct(*keys)))
    cardinality_check = when(col("_matches") > 1, raise_error(error_message))
    updates = {
        name: cardinality_check.otherwise(col(f"_new_{name}")) for name in assignments
    }
    joined = skew_join(target, new_values, keys, "left", spread_by=target.columns)
    return update_where(joined, updates, col("_matches").isNotNull()).select(
        *target.columns
    )


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows that match ``condition``, keeping those where it is false or null."""
    return rows.where(~condition | condition.isNull())


def delete_with_audit(
    table: StoredTable, condition: Column, audit_table: StoredTable, batch: Batch
) -> None:
    """Delete rows from a stored table and log their audited columns to ``audit_table``.

    The audit log is written first, while the rows still exist, and both writes are tagged with
    ``batch``. A run that fails between them can be retried without losing or duplicating audit rows.
    """
    rows = table.read()
    audit_table.append(rows.where(condition).select(*audit_table.schema.names), batch)
    table.replace(delete_where(rows, condition), batch)
