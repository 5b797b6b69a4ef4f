"""Column projection and row filtering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tallyhouse.claims.terms import BUCKETS, EXAMINER_FIELD, MEDICAL_BUCKET, is_open
from tallyhouse.functions.dates import as_date
from tallyhouse.functions.text import matches
from tallyhouse.sources.tables import read_table


def worksheets_with_disability(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT t.*, ... AS``: select all worksheet columns plus the total disability estimate."""
    disability_amount = (col("td_amount") + col("pd_amount")).alias("disability_amount")
    worksheets = read_table(spark, data_dir, "reserving_tool").alias("sheet")
    return worksheets.select("sheet.*", disability_amount)


def mid_sized_changes(
    spark: SparkSession,
    data_dir: str,
    lower_bound: int = 100,
    upper_bound: int = 10_000,
) -> DataFrame:
    """Comparisons: filter changes to a half-open amount range, excluding the base medical type."""
    amount = col("reserve_amount")
    return (
        read_table(spark, data_dir, "reserve")
        .where((amount >= lower_bound) & (amount < upper_bound))
        .where(col("reserve_type_id") != MEDICAL_BUCKET)
        .select("reserve_id", "reserve_type_id", "reserve_amount")
    )


def open_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """``AND`` within ``OR``: return open claimants, excluding those reopened with a null reason."""
    claimant = read_table(spark, data_dir, "claimant")
    return claimant.where(is_open()).select(
        "claimant_id", "claim_status_id", "reopened_reason_id"
    )


def changes_on_bucket_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """``IN (...)``: return changes booked directly to a reserve bucket rather than a subtype."""
    changes = read_table(spark, data_dir, "reserve").where(
        col("reserve_type_id").isin(*BUCKETS)
    )
    return changes.select("reserve_id", "reserve_type_id", "reserve_amount")


def unassigned_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """``IS NULL``: return students with no assigned school."""
    results = read_table(spark, data_dir, "school_results")
    return results.where(col("school_assigned").isNull()).select(
        "student_id", "overall_score"
    )


def field_history(
    spark: SparkSession, data_dir: str, field: str = EXAMINER_FIELD
) -> DataFrame:
    """``=`` under a case-insensitive collation: return a field's log entries, preserving case."""
    return read_table(spark, data_dir, "claim_log").where(matches("field_name", field))


def change_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``CASE WHEN``: classify each reserve change as an increase, a release or no effect."""
    amount = col("reserve_amount")
    direction = (
        when(amount > 0, "increase").when(amount < 0, "release").otherwise("no effect")
    )
    return read_table(spark, data_dir, "reserve").select(
        "reserve_id", direction.alias("direction")
    )


def claimants_by_change_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subquery in ``FROM``: count claimants by their number of reserve changes."""
    reserve = read_table(spark, data_dir, "reserve").where(
        col("claimant_id").isNotNull()
    )
    change_counts = reserve.groupBy("claimant_id").agg(count("*").alias("changes"))
    return change_counts.groupBy("changes").agg(count("*").alias("claimants"))


def claims_opened_by(
    spark: SparkSession, data_dir: str, as_of: date | str = "1/1/2019"
) -> DataFrame:
    """Typed variable: return claims opened on or before ``as_of``, using a parameterized query."""
    return spark.sql(
        "SELECT claim_id, opened_on FROM {claim} WHERE CAST(opened_on AS DATE) <= :as_of",
        args={"as_of": as_date(as_of)},
        claim=read_table(spark, data_dir, "claim"),
    )
