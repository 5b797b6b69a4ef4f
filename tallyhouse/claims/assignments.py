"""Current and historical examiner assignments, derived from the claim change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.claims.terms import assignments
from tallyhouse.operators.changes import update_where
from tallyhouse.operators.groups import repeat_rows_with_shuffle, latest_per_key
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import OrderedGroups, as_of_join


def current_examiner(claim_log: DataFrame) -> DataFrame:
    """Return each claim's latest assignments, including ties and duplicates, sorted by claim.

    Duplicates are shuffled as one row with a count and expanded only after the sort. Heavily
    duplicated rows are expanded across multiple tasks.
    """
    assignment_log = assignments(claim_log)
    row_counts = assignment_log.groupBy(*assignment_log.columns).count()
    latest = latest_per_key(
        row_counts, ["claim_id"], "assigned_date", source=assignment_log
    )
    expanded = repeat_rows_with_shuffle(latest, "count", order=["claim_id", "examiner"])
    return expanded.select(
        "claim_id", col("examiner").alias("current_examiner"), "assigned_date"
    )


def sync_examiners(claim: DataFrame, claim_log: DataFrame) -> DataFrame:
    """Update each claim's examiner from its latest log entry and add an ``outcome`` column.

    The outcome is ``updated``, ``same``, ``no_entry``, or ``conflict`` when the latest entries
    disagree. Only ``updated`` changes the claim, and it may set the examiner to null.
    """
    age = lit("1970-01-01").cast("timestamp_ntz") - col("assigned_date")
    # The latest entries agree if their min and max examiner match, so one aggregation is enough.
    latest_bounds = (
        assignments(claim_log)
        .groupBy("claim_id")
        .agg(
            F.min(struct(age.alias("age"), "examiner")).alias("lowest"),
            F.max(struct("assigned_date", "examiner")).alias("highest"),
        )
    )
    latest_examiner = col("highest.examiner")
    outcome = (
        when(col("highest").isNull(), "no_entry")
        .when(~latest_examiner.eqNullSafe(col("lowest.examiner")), "conflict")
        .when(latest_examiner.eqNullSafe(col("examiner_code")), "same")
        .otherwise("updated")
    )
    with_outcome = claim.join(latest_bounds, "claim_id", "left").withColumn(
        "outcome", outcome
    )
    synced = update_where(
        with_outcome, {"examiner_code": latest_examiner}, col("outcome") == "updated"
    )
    return synced.select(*claim.columns, "outcome")


def build_examiner_history(claim_log: DataFrame) -> DataFrame:
    """Build each claim's SCD Type 2 examiner history. The current row has a null ``valid_to``."""
    assignment_log = assignments(claim_log)
    # The struct distinguishes a null examiner from having no previous assignment.
    examiner_struct = struct("examiner")
    return (
        OrderedGroups.of(
            _deduplicate_assignments(assignment_log),
            ["claim_id"],
            ["assigned_date"],
            probe=assignment_log,
        )
        .with_previous("previous", examiner_struct)
        .where(~col("previous").eqNullSafe(examiner_struct))
        .with_next("valid_to", col("assigned_date"))
        .to_frame()
        .select(
            "claim_id",
            col("examiner").alias("examiner_code"),
            col("assigned_date").alias("valid_from"),
            "valid_to",
        )
    )


def changes_by_assigned_examiner(
    reserve: DataFrame, claimant: DataFrame, claim_log: DataFrame
) -> DataFrame:
    """Return the examiner assigned as of each reserve change, and whether they entered it."""
    claims = claimant.select("claimant_id", "claim_id")
    changes = skew_join(
        reserve, claims, ["claimant_id"], spread_by=["reserve_id"]
    ).select("reserve_id", "claim_id", "entered_on", "entered_by")
    history = _deduplicate_assignments(assignments(claim_log)).withColumnsRenamed(
        {"assigned_date": "entered_on", "examiner": "assigned_examiner"}
    )
    with_examiner = as_of_join(
        changes, history, ["claim_id"], "entered_on", row_id="reserve_id"
    )
    entered_by_examiner = (col("entered_by") == col("assigned_examiner")).eqNullSafe(
        True
    )
    return with_examiner.select(
        "reserve_id",
        "claim_id",
        "assigned_examiner",
        entered_by_examiner.alias("entered_by_examiner"),
    )


def _deduplicate_assignments(assignment_log: DataFrame) -> DataFrame:
    """Keep one assignment per claim and timestamp, breaking ties by the maximum examiner name."""
    return assignment_log.groupBy("claim_id", "assigned_date").agg(
        F.max("examiner").alias("examiner")
    )
