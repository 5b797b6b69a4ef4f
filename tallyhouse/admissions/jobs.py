"""Admissions jobs that run against a data directory.

Cleaning jobs never modify their input. They write the updated table under ``output_dir`` (by
default a new directory in the session's shared directory), then read it back and return it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.admissions import cleaning, loading, preferences, resubmissions, seats
from tallyhouse.plans.checkpoints import resolve_output_dir
from tallyhouse.sources.stored import store
from tallyhouse.sources.tables import read_validated_table, read_table


def results_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the yearly sheets in ``data_dir`` into one table, quarantining malformed rows."""
    path = f"{resolve_output_dir(spark, output_dir)}/school_results"
    return loading.import_sheets(spark, data_dir, path).read()


def clean_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill null grades, normalize delimiters and give unassigned top scorers their first choice."""
    return _apply_correction(spark, data_dir, output_dir, cleaning.clean_results)


def fill_grade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill null entering grade levels with the default."""
    return _apply_correction(spark, data_dir, output_dir, cleaning.fill_grade)


def normalize_delimiters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the delimiters in school preferences to commas."""
    return _apply_correction(spark, data_dir, output_dir, cleaning.normalize_delimiters)


def assign_preference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Use the full preference string as the assigned school for unassigned top scorers."""
    return _apply_correction(spark, data_dir, output_dir, cleaning.assign_preference)


def assign_first_choice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign unassigned top scorers to their first-choice school."""
    return _apply_correction(spark, data_dir, output_dir, cleaning.assign_first_choice)


def drop_blank_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop rows with a null submission time."""
    return _apply_correction(spark, data_dir, output_dir, cleaning.drop_blank_rows)


def first_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each student's first-choice school."""
    return preferences.preview_first_choice(
        read_table(spark, data_dir, "school_results")
    )


def demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's demand and placements by year."""
    return preferences.compute_school_demand(
        read_table(spark, data_dir, "school_results")
    )


def seat_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each year's limited seats to applicants by score and ranked preferences."""
    return seats.allocate_seats(read_table(spark, data_dir, "school_results"))


def resubmitted_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate form submissions, so that each family can be counted once."""
    return resubmissions.find_resubmitted_forms(
        read_table(spark, data_dir, "school_results")
    )


def _apply_correction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    correction: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    corrected = correction(read_validated_table(spark, data_dir, "school_results"))
    return store(corrected, f"{resolve_output_dir(spark, output_dir)}/school_results")
