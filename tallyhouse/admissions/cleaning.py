"""Cleaning steps for the admission results. Each is idempotent and returns the updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace, trim

from tallyhouse.functions.text import first_token, matches
from tallyhouse.operators.changes import delete_where, update_where

# The default for a missing grade, and the score that qualifies a student for their chosen school.
DEFAULT_GRADE_LEVEL = 1
TOP_SCORE = 99

# Parents separate schools with either delimiter, and enter "none" when no school was assigned.
DELIMITER = ","
ALTERNATE_DELIMITER = "/"
UNASSIGNED_SCHOOL = "none"


def fill_grade(
    school_results: DataFrame, grade: int = DEFAULT_GRADE_LEVEL
) -> DataFrame:
    """Fill null entering grade levels with ``grade``."""
    is_missing = col("entering_grade_level").isNull()
    return update_where(
        school_results, {"entering_grade_level": lit(grade)}, is_missing
    )


def normalize_delimiters(school_results: DataFrame) -> DataFrame:
    """Normalize the delimiters in ``school_preferences`` to commas."""
    normalized = replace("school_preferences", lit(ALTERNATE_DELIMITER), lit(DELIMITER))
    return update_where(school_results, {"school_preferences": normalized})


def assign_preference(
    school_results: DataFrame, min_score: int = TOP_SCORE
) -> DataFrame:
    """Assign the full preference string to unassigned students scoring at least ``min_score``.

    Intended for sheets that list one school per student; see ``assign_first_choice``.
    """
    qualifies = col("school_assigned").isNull() & (col("overall_score") >= min_score)
    return update_where(
        school_results, {"school_assigned": col("school_preferences")}, qualifies
    )


def assign_first_choice(school_results: DataFrame, score: int = TOP_SCORE) -> DataFrame:
    """Normalize delimiters, then give unassigned students with this score their first choice."""
    is_unassigned = col("school_assigned").isNull() | matches(
        trim("school_assigned"), UNASSIGNED_SCHOOL
    )
    return update_where(
        normalize_delimiters(school_results),
        {"school_assigned": first_token("school_preferences", DELIMITER)},
        is_unassigned & (col("overall_score") == score),
    )


def clean_results(school_results: DataFrame) -> DataFrame:
    """Fill grades, normalize delimiters and assign first choices, in one pass without a shuffle."""
    return assign_first_choice(fill_grade(school_results))


def drop_blank_rows(school_results: DataFrame) -> DataFrame:
    """Drop rows with a null ``submitted_at``, regardless of their other columns."""
    return delete_where(school_results, col("submitted_at").isNull())
