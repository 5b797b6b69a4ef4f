"""Database-style key constraints and row validation rules, enforced as batch jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType, VarcharType

# Standard SQLSTATE codes used to report rejected rows and failed checks.
SQLSTATE_CARDINALITY_VIOLATION = "21000"
SQLSTATE_STRING_TOO_LONG = "22001"
SQLSTATE_KEY_VIOLATION = "23000"
SQLSTATE_RULE_VIOLATION = "45000"


class IntegrityError(Exception):
    """Raised when a batch violates a rule or key constraint. None of its rows are written."""

    def __init__(self, sql_state: str, message: str) -> None:
        super().__init__(f"[{sql_state}] {message}")
        self.sql_state = sql_state
        self.message = message


@dataclass(frozen=True)
class Rule:
    """A validation rule that rejects rows where ``broken`` is true. Rows where it is null pass."""

    broken: Column
    message: str
    sql_state: str = SQLSTATE_RULE_VIOLATION


def validate_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``sql_state`` and ``message`` of the first rule each row violates; null if none."""

    def first_violation(labels: list[str]) -> Column:
        cases = (
            when(rule.broken, label) for rule, label in zip(rules, labels, strict=True)
        )
        return coalesce(*cases, lit(None).cast("string"))

    return df.withColumns(
        {
            "sql_state": first_violation([rule.sql_state for rule in rules]),
            "message": first_violation([rule.message for rule in rules]),
        }
    )


def length_rules(schema: StructType) -> list[Rule]:
    """Build a rule per ``varchar(n)`` column to reject overlong values rather than truncate them."""
    max_lengths = {
        field.name: field.dataType.length
        for field in schema
        if isinstance(field.dataType, VarcharType)
    }
    return [
        Rule(
            length(name) > limit,
            f"{name} has over {limit} characters",
            SQLSTATE_STRING_TOO_LONG,
        )
        for name, limit in max_lengths.items()
    ]


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate or null primary key values with their ``row_count``.

    Rows with a null in any key column are reported as one group, with all key columns set to null.
    """
    has_null_key = reduce(or_, (col(name).isNull() for name in keys))
    return (
        df.select(*(when(~has_null_key, col(name)).alias(name) for name in keys))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .where((col("row_count") > 1) | has_null_key)
    )


def find_orphans(
    child_df: DataFrame,
    keys: Sequence[str],
    parent_df: DataFrame,
    parent_keys: Sequence[str],
) -> DataFrame:
    """Return non-null foreign key values missing from the parent, with their ``row_count``.

    Both sides are reduced to one row per key before the join to avoid skew.
    """
    child_counts_df = (
        child_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
    )
    parent_keys_df = parent_df.select(*parent_keys).toDF(*keys).distinct()
    return child_counts_df.join(parent_keys_df, list(keys), "left_anti")


def find_all_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, str]
) -> DataFrame:
    """Return ``child_column``, ``missing_value`` and ``row_count`` for each non-null orphaned key.

    ``foreign_keys`` maps each integer or string ``table.column`` to its parent column. Every table
    is scanned once, and all child and parent values are compared in a single aggregation.
    """
    children = list(foreign_keys)
    parents = sorted(set(foreign_keys.values()))
    # A column's role is its index in the group: 0 for the parent, 1 and up for its children.
    column_groups = [
        [parent, *(c for c in children if foreign_keys[c] == parent)]
        for parent in parents
    ]

    def unpivot_keys(table_name: str, df: DataFrame) -> DataFrame:
        def build_entry(key_index: int, role: int, column: str) -> Column:
            is_string = dict(df.dtypes)[column] == "string"
            number, text = (
                (lit(None), col(column)) if is_string else (col(column), lit(None))
            )
            return struct(
                lit(key_index), lit(role), number.cast("long"), text.cast("string")
            )

        entries = (
            build_entry(key_index, role, name.partition(".")[2])
            for key_index, group in enumerate(column_groups)
            for role, name in enumerate(group)
            if name.startswith(f"{table_name}.")
        )
        return df.select(inline(array(*entries))).toDF("key", "role", "number", "text")

    missing_value = coalesce("text", col("number").cast("string")).alias(
        "missing_value"
    )
    role_counts = (
        count_if(col("role") == role) for role in range(max(map(len, column_groups)))
    )
    column_names = array(*(lit(group) for group in column_groups))
    return (
        reduce(DataFrame.union, (unpivot_keys(*table) for table in tables.items()))
        .dropna("all", subset=["number", "text"])
        .groupBy("key", "number", "text")
        .agg(array(*role_counts).alias("uses"))
        .where(col("uses")[0] == 0)
        .select("key", missing_value, posexplode("uses").alias("role", "row_count"))
        .where(col("row_count") > 0)
        .withColumn("child_column", column_names[col("key")][col("role")])
        .select("child_column", "missing_value", "row_count")
    )


def require_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``IntegrityError`` unless the key is unique and non-null."""
    _require_no_violations(
        find_key_violations(df, keys), "primary key is repeated or null"
    )


def require_foreign_key(
    child_df: DataFrame,
    keys: Sequence[str],
    parent_df: DataFrame,
    parent_keys: Sequence[str],
) -> None:
    """Raise ``IntegrityError`` unless every non-null child key exists in the parent."""
    _require_no_violations(
        find_orphans(child_df, keys, parent_df, parent_keys),
        "foreign key has no parent",
    )


def _require_no_violations(violations_df: DataFrame, description: str) -> None:
    # An aggregate scans all partitions at once, whereas ``first`` would scan a few at a time.
    example = violations_df.agg(F.min(struct(*violations_df.columns))).first()[0]
    if example is not None:
        raise IntegrityError(
            SQLSTATE_KEY_VIOLATION, f"{description}: {example.asDict()}"
        )
