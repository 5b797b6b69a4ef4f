"""Recipes for grouping and aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyhouse.claims.terms import BUCKETS, with_reserve_bucket
from tallyhouse.functions.dates import month_start
from tallyhouse.operators.pivot import pivot_sum
from tallyhouse.sources.tables import read_table, read_tables


def log_entries_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """``COUNT(*)`` and ``COUNT(column)``: count log entries and non-null new values per field."""
    grouped = read_table(spark, data_dir, "claim_log").groupBy("field_name")
    return grouped.agg(
        count("*").alias("entries"), count("new_value").alias("with_value")
    )


def reserves_by_claimant_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SUM`` over two keys: sum reserves by claimant and type; null if all amounts are null."""
    grouped = read_table(spark, data_dir, "reserve").groupBy(
        "claimant_id", "reserve_type_id"
    )
    return grouped.agg(F.sum("reserve_amount").alias("total_amount"))


def mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``AVG``: average the non-null scores by school year and grade."""
    results = read_table(spark, data_dir, "school_results")
    grouped = results.groupBy("school_year", "entering_grade_level")
    return grouped.agg(avg("overall_score").alias("mean_score"))


def user_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``MIN`` and ``MAX``: find the amount and timestamp ranges of each user's reserve changes."""
    return (
        read_table(spark, data_dir, "reserve")
        .groupBy("entered_by")
        .agg(
            F.min("reserve_amount").alias("lowest_amount"),
            F.max("reserve_amount").alias("highest_amount"),
            F.min("entered_on").alias("first_entered_on"),
            F.max("entered_on").alias("last_entered_on"),
        )
    )


def reserve_control_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates without ``GROUP BY``: return one row of reserve totals, even for an empty table."""
    return read_table(spark, data_dir, "reserve").agg(
        count("*").alias("change_count"), F.sum("reserve_amount").alias("total_amount")
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``GROUP BY`` an expression: count activity rows by month and kind, including duplicates."""
    month = month_start("created_at").alias("month")
    grouped = read_table(spark, data_dir, "activity").groupBy(month, "kind")
    return grouped.agg(count("*").alias("row_count"))


def photos_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns functionally dependent on the group key: count by id, then join the username."""
    photos = read_table(spark, data_dir, "photos")
    counts = photos.groupBy(col("user_id").alias("id")).agg(
        count("*").alias("photo_count")
    )
    return (
        read_table(spark, data_dir, "accounts")
        .select("id", "username")
        .join(counts, "id")
    )


def shared_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """``HAVING``: find claims with more than one claimant."""
    claimant = read_table(spark, data_dir, "claimant").where(
        col("claim_id").isNotNull()
    )
    claimant_counts = claimant.groupBy("claim_id").agg(count("*").alias("claimants"))
    return claimant_counts.where(col("claimants") > 1)


def types_used_by_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """``DISTINCT``: list the unique pairs of user and reserve type in the reserve changes."""
    return (
        read_table(spark, data_dir, "reserve")
        .select("entered_by", "reserve_type_id")
        .distinct()
    )


def buckets_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """``PIVOT``: sum reserves into one column per bucket, grouping by the remaining columns."""
    changes = with_reserve_bucket(
        **read_tables(spark, data_dir, "reserve", "claim_codes")
    )
    pivot_input = changes.select("entered_by", "bucket", "reserve_amount")
    return pivot_sum(pivot_input, "bucket", BUCKETS, "reserve_amount")


def bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchy rollup: map reserve types to their parent buckets and sum reserves per bucket."""
    changes = with_reserve_bucket(
        **read_tables(spark, data_dir, "reserve", "claim_codes")
    )
    return changes.groupBy("bucket").agg(F.sum("reserve_amount").alias("total_amount"))
