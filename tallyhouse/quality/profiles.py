"""Column profiling to help choose data types and candidate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    length,
    lit,
    rpad,
    when,
)
from pyspark.sql.types import DataType

from tallyhouse.plans.sizing import estimate_size_bytes
from tallyhouse.sources.schemas import TIMESTAMP, TEXT


def column_profile(
    tables: Mapping[str, DataFrame], small_table_bytes: int = 8 << 20
) -> DataFrame:
    """Return one row of exact statistics per column of the given tables, including empty tables.

    Reports row, null and distinct counts along with the minimum, maximum and mode, breaking ties by
    lowest value. Values are compared in their native type and formatted as strings. ``max_length``
    is the longest string length in code points. These value statistics are null for a column with
    no non-null values.

    Counts are pre-aggregated by value before the shuffle, so skewed values add no cost. Tables of
    up to ``small_table_bytes`` are scanned once and aggregated together. Larger tables are scanned
    column by column, so each task holds only the raw values of one column. This adds no I/O for
    Parquet, but DataFrames that are expensive to compute should be materialized first.
    """
    small_tables = {
        name: df
        for name, df in tables.items()
        if estimate_size_bytes(df) <= small_table_bytes
    }
    profiles = [_profile_all_columns(small_tables)] if small_tables else []
    for name, df in tables.items():
        if name not in small_tables:
            profiles += [
                _profile_single_column(name, df, index)
                for index in range(len(df.columns))
            ]
    return reduce(DataFrame.union, profiles)


def _profile_single_column(table_name: str, df: DataFrame, index: int) -> DataFrame:
    """Profile the column at ``index``. The statistics use a global aggregate, avoiding a sort."""
    field = df.schema[index]
    dtypes = [field.dataType]
    renamed = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    by_value = renamed.groupBy(
        col(f"_{index}").alias(_slot_column_name(dtypes, field.dataType))
    )
    name_columns = lit(table_name).alias("table_name"), lit(field.name).alias(
        "column_name"
    )
    return by_value.agg(count("*").alias("rows")).agg(
        *name_columns, *_profile_aggregates(dtypes)
    )


def _profile_all_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile all columns with one scan per table and two shuffles."""
    columns = [(name, field) for name, df in tables.items() for field in df.schema]
    dtypes = list(dict.fromkeys([TEXT, *(field.dataType for _, field in columns)]))
    column_ids = {
        (name, field.name): column_id for column_id, (name, field) in enumerate(columns)
    }
    unpivoted_dfs = [
        _unpivot_columns(
            df, [column_ids[name, column] for column in df.columns], dtypes
        )
        for name, df in tables.items()
    ]
    placeholders = unpivoted_dfs[0].sparkSession.range(len(columns), numPartitions=1)
    unpivoted_dfs.append(
        placeholders.select(col("id").cast("int").alias("column"), lit(0).alias("rows"))
    )

    def get_name(part_index: int) -> Column:
        return get(
            lit([qualified_name[part_index] for qualified_name in column_ids]), "column"
        )

    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            unpivoted_dfs,
        )
        .groupBy("column", *(_slot_column_name(dtypes, dtype) for dtype in dtypes))
        .agg(F.sum("rows").alias("rows"))
        .groupBy("column")
        .agg(
            get_name(0).alias("table_name"),
            get_name(1).alias("column_name"),
            *_profile_aggregates(dtypes),
        )
        .drop("column")
    )


def _profile_aggregates(dtypes: Sequence[DataType]) -> list[Column]:
    """Build aggregates over distinct values, held in per-type slot columns with counts in ``rows``."""
    slots = [_slot_column_name(dtypes, dtype) for dtype in dtypes]
    frequency = col("rows")
    is_null = coalesce(*(when(isnotnull(slot), False) for slot in slots), lit(True))
    value = when(~is_null, F.struct(*slots))
    by_frequency = when(
        ~is_null, F.struct((-frequency).alias("lack"), value.alias("value"))
    )
    text = (
        col(_slot_column_name(dtypes, TEXT)) if TEXT in dtypes else lit(None).cast(TEXT)
    )

    def to_string(struct: Column) -> Column:
        return coalesce(
            *(
                _format_value(struct[_slot_column_name(dtypes, dtype)], dtype)
                for dtype in dtypes
            )
        )

    return [
        coalesce(F.sum(frequency), lit(0)).alias("row_count"),
        coalesce(F.sum(frequency * is_null.cast("int")), lit(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        to_string(F.min(value)).alias("min_value"),
        to_string(F.max(value)).alias("max_value"),
        to_string(F.min(by_frequency)["value"]).alias("top_value"),
        F.max(when(~is_null, frequency)).alias("top_count"),
        F.max(length(text)).alias("max_length"),
    ]


def _unpivot_columns(
    df: DataFrame, column_ids: Sequence[int], dtypes: Sequence[DataType]
) -> DataFrame:
    """Unpivot to one row per cell, with its ``column`` id and its value in its type's slot column."""

    def build_cell(column_id: int, column_type: DataType) -> Column:
        values = (
            col(f"_{column_id}") if dtype == column_type else lit(None).cast(dtype)
            for dtype in dtypes
        )
        slots = (
            value.alias(_slot_column_name(dtypes, dtype))
            for value, dtype in zip(values, dtypes, strict=True)
        )
        return F.struct(lit(column_id).alias("column"), *slots)

    cells = array(*map(build_cell, column_ids, (field.dataType for field in df.schema)))
    renamed = df.toDF(*(f"_{column_id}" for column_id in column_ids))
    return renamed.select(inline(cells), lit(1).alias("rows"))


def _slot_column_name(dtypes: Sequence[DataType], kind: DataType) -> str:
    return f"slot_{dtypes.index(kind)}"


def _format_value(value: Column, kind: DataType) -> Column:
    text = value.cast("string")
    if kind != TIMESTAMP:
        return text
    # A format pattern would convert via the session time zone, where some local times do not exist.
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )
