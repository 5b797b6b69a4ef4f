"""Parse and aggregate the free-text lists of preferred schools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    locate,
    lower,
    posexplode,
    trim,
)

from tallyhouse.admissions.cleaning import (
    DELIMITER,
    ALTERNATE_DELIMITER,
    drop_blank_rows,
    normalize_delimiters,
)
from tallyhouse.functions.text import first_token, tokens


def preferred_schools() -> Column:
    """Return the lowercased, trimmed school names in preference order, keeping duplicates."""
    return tokens(lower("school_preferences"), [DELIMITER, ALTERNATE_DELIMITER])


def assigned_school() -> Column:
    """Return the assigned school's name, normalized as in ``preferred_schools``."""
    return lower(trim("school_assigned"))


def preview_first_choice(school_results: DataFrame) -> DataFrame:
    """Preview the school ``assign_first_choice`` would pick and the first comma's position."""
    return normalize_delimiters(school_results).select(
        "student_id",
        "school_preferences",
        locate(DELIMITER, "school_preferences").alias("comma_index"),
        first_token("school_preferences", DELIMITER).alias("preferred_school"),
    )


def compute_school_demand(school_results: DataFrame) -> DataFrame:
    """Count applicants, first choices and placed applicants per school and year.

    Names are lowercased and trimmed before comparison, and each form counts once per school.
    """
    distinct_preferences = array_distinct(preferred_schools())
    return (
        drop_blank_rows(school_results)
        .select(
            "school_year",
            assigned_school().alias("assigned"),
            posexplode(distinct_preferences).alias("position", "school"),
        )
        .groupBy("school_year", "school")
        .agg(
            count("*").alias("applicants"),
            count_if(col("position") == 0).alias("first_choices"),
            count_if(col("assigned") == col("school")).alias("placed"),
        )
    )
