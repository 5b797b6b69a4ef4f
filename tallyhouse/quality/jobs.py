"""Key constraint checks, which return no rows for valid data, and claims table profiling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.text import joined
from tallyhouse.operators.integrity import find_all_orphans, find_key_violations
from tallyhouse.quality import profiles
from tallyhouse.sources.tables import read_table, read_tables

CLAIMS_TABLES = (
    "claim_codes",
    "staff",
    "claim",
    "claimant",
    "reserve",
    "claim_log",
    "reserving_tool",
)

UNIQUE_COLUMNS = (
    "claimant.claimant_id",
    "claim.claim_number",
    "accounts.username",
    "activity.event_id",
)

# Maps each child column to the parent column it references.
FOREIGN_KEYS = {
    "reserve.claimant_id": "claimant.claimant_id",
    "reserve.entered_by": "staff.user_name",
    "claimant.claim_id": "claim.claim_id",
    "claim_log.pk": "claim.claim_id",
    "reserving_tool.claim_number": "claim.claim_number",
    "claim.examiner_code": "staff.user_name",
    "photos.user_id": "accounts.id",
    "activity.user_id": "accounts.id",
    "activity.followee_id": "accounts.id",
    "activity.photo_id": "photos.id",
    "activity.series_id": "series.id",
}


def primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null values in keys that should be unique."""
    like_events = read_table(spark, data_dir, "activity").where(col("kind") == "like")
    key_dfs = {name: _column(spark, data_dir, name) for name in UNIQUE_COLUMNS}
    key_dfs["likes"] = like_events.select("user_id", "photo_id")
    violations = (
        find_key_violations(df, df.columns).select(
            lit(name).alias("key_name"),
            joined(":", *(col(column).cast("string") for column in df.columns)).alias(
                "key_value"
            ),
            "row_count",
        )
        for name, df in key_dfs.items()
    )
    return reduce(DataFrame.union, violations)


def foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row."""
    table_names = {
        column.partition(".")[0] for pair in FOREIGN_KEYS.items() for column in pair
    }
    return find_all_orphans(
        read_tables(spark, data_dir, *sorted(table_names)), FOREIGN_KEYS
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the claims tables: null count, distinct count, range and mode."""
    return profiles.column_profile(read_tables(spark, data_dir, *CLAIMS_TABLES))


def _column(spark: SparkSession, data_dir: str, qualified_name: str) -> DataFrame:
    table, column = qualified_name.split(".")
    return read_table(spark, data_dir, table).select(column)
