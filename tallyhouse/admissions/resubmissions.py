"""Detect duplicate form submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallyhouse.admissions.cleaning import drop_blank_rows
from tallyhouse.operators.joins import skew_join

# There is no family id, so a form is identified by its submission time and all its answers.
FORM_DEDUP_KEYS = (
    "school_year",
    "submitted_at",
    "entering_grade_level",
    "overall_score",
    "school_preferences",
    "school_assigned",
)


def find_resubmitted_forms(school_results: DataFrame) -> DataFrame:
    """Return duplicate forms with their submission count, excluding the original (lowest id).

    Strings are compared exactly and nulls are equal. Rows with a null submission time are ignored.
    Deleting the returned ids deduplicates the forms.
    """
    # Wrap the key columns in a struct to make the join null-safe.
    forms = drop_blank_rows(school_results).select(
        "student_id", struct(*FORM_DEDUP_KEYS).alias("form")
    )
    duplicate_groups = (
        forms.groupBy("form")
        .agg(
            F.min("student_id").alias("original_student_id"),
            count("*").alias("times_sent"),
        )
        .where(col("times_sent") > 1)
    )
    duplicates = skew_join(forms, duplicate_groups, ["form"], spread_by=["student_id"])
    return duplicates.where(col("student_id") != col("original_student_id")).select(
        "student_id",
        "original_student_id",
        "form.school_year",
        "form.submitted_at",
        "times_sent",
    )
