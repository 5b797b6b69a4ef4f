"""Scalar SQL functions, including those whose Spark equivalents have different semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, locate, replace, trim, when

from tallyhouse.claims.terms import ESTIMATE_COLUMNS, with_claim
from tallyhouse.functions.dates import calendar_days_between, weekday_name
from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.functions.text import first_token, joined
from tallyhouse.sources.tables import read_table

_NAME_COLUMNS = ("last_name", "first_name", "middle_name")


def estimates_without_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ISNULL`` or ``IFNULL``: replace null worksheet estimates with 0."""
    filled_cols = (zero_if_null(name).alias(name) for name in ESTIMATE_COLUMNS)
    return read_table(spark, data_dir, "reserving_tool").select(
        "reserving_tool_id", *filled_cols
    )


def full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """String ``+`` or ``CONCAT``: return each account's full name, or null if any part is null."""
    full_name = joined(" ", "first_name", "last_name").alias("full_name")
    return read_table(spark, data_dir, "accounts").select("id", full_name)


def trimmed_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``TRIM``: remove leading and trailing spaces from patient names."""
    trimmed_cols = (trim(name).alias(name) for name in _NAME_COLUMNS)
    return read_table(spark, data_dir, "claimant").select("claimant_id", *trimmed_cols)


def single_line_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``REPLACE``: replace newlines with spaces in non-null reserve change notes."""
    notes_df = read_table(spark, data_dir, "reserve").where(col("note").isNotNull())
    return notes_df.select(
        "reserve_id", replace("note", lit("\n"), lit(" ")).alias("note")
    )


def delimiter_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``CHARINDEX``: locate the first comma and slash in school preferences (0 if not found)."""
    return read_table(spark, data_dir, "school_results").select(
        "student_id",
        locate(",", "school_preferences").alias("first_comma"),
        locate("/", "school_preferences").alias("first_slash"),
    )


def claim_number_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """``LEFT``: return each claim number up to its first hyphen, or unchanged if it has none."""
    hyphen_pos = locate("-", "claim_number")
    prefix = when(hyphen_pos > 0, left("claim_number", hyphen_pos - 1)).otherwise(
        col("claim_number")
    )
    return read_table(spark, data_dir, "claim").select("claim_id", prefix.alias("stem"))


def username_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """First token: return each username up to its first dot. A missing dot needs no guard."""
    prefix = first_token("username", ".").alias("stem")
    return read_table(spark, data_dir, "accounts").select("id", prefix)


def worksheet_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """``+``, ``-`` and ``*``: compute derived amounts for each worksheet, propagating nulls."""
    medical, td, pd, expense = (col(name) for name in ESTIMATE_COLUMNS)
    return read_table(spark, data_dir, "reserving_tool").select(
        "reserving_tool_id",
        (medical + td + pd + expense).alias("total_amount"),
        (medical - expense).alias("medical_less_expense"),
        (medical * 2).alias("doubled_medical"),
    )


def expense_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """``/``: return each worksheet's expense-to-medical ratio, or null on division by zero."""
    expense_ratio = safe_divide(col("expense_amount"), col("medical_amount")).alias(
        "expense_ratio"
    )
    return read_table(spark, data_dir, "reserving_tool").select(
        "reserving_tool_id", expense_ratio
    )


def halved_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ROUND``: halve each medical estimate to the cent. Decimals represent half cents exactly."""
    half_medical = F.round(col("medical_amount") / 2, 2).alias("half_medical")
    return read_table(spark, data_dir, "reserving_tool").select(
        "reserving_tool_id", half_medical
    )


def days_to_reopening(spark: SparkSession, data_dir: str) -> DataFrame:
    """``DATEDIFF(day, ...)``: count calendar days from a claim's opening to each reopening."""
    reopened_df = read_table(spark, data_dir, "claimant").where(
        col("reopened_date").isNotNull()
    )
    joined_df = with_claim(
        reopened_df, read_table(spark, data_dir, "claim"), "opened_on"
    )
    days = calendar_days_between("opened_on", "reopened_date").alias("days")
    return joined_df.select("claimant_id", days)


def posting_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """``DAYNAME``: return the full name of the weekday on which each photo was posted."""
    day = weekday_name("created_at").alias("day")
    return read_table(spark, data_dir, "photos").select("id", day)
