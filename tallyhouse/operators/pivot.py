"""Pivot aggregations over a fixed set of buckets."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def parent_bucket(node: Column, parent: Column, roots: Collection[int]) -> Column:
    """Return the first of ``parent`` and ``node`` that is in ``roots``, or null if neither is."""
    return when(parent.isin(*roots), parent).when(node.isin(*roots), node)


def pivot_sum(
    df: DataFrame,
    pivot_col: str,
    output_names: Mapping[object, str],
    measure_col: str,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Sum ``measure_col`` into one column for each ``pivot_col`` value in ``output_names``.

    Rows are grouped by ``keys``, by default all remaining columns. A cell without values is null.
    Conditional aggregation needs one shuffle, whereas ``GroupedData.pivot`` needs two.
    """
    if keys is None:
        keys = [name for name in df.columns if name not in (pivot_col, measure_col)]
    aggregates = (
        F.sum(when(col(pivot_col) == value, col(measure_col))).alias(name)
        for value, name in output_names.items()
    )
    return df.groupBy(*keys).agg(*aggregates)
