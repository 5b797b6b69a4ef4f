"""Reports on published worksheets: estimate changes and reconciliation with booked reserves."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, max_by, struct

from tallyhouse.claims.terms import (
    MEDICAL_BUCKET,
    PUBLISH_ORDER,
    assignments,
    with_reserve_bucket,
    compute_claim_totals,
    money_sum,
    publishes,
)
from tallyhouse.functions.dates import as_date, calendar_days_between
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.groups import repeat_rows_with_shuffle, first_last_per_key
from tallyhouse.operators.inserts import stage_table
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.sources.schemas import ID, TIMESTAMP, MONEY_TOTAL, TEXT, build_schema

LAST_PUBLISHES = build_schema(claim_number=TEXT, last_published_date=TIMESTAMP)
LAST_ASSIGNMENTS = build_schema(claim_id=ID, examiner_assigned_date=TIMESTAMP)


def first_last_medical(
    reserving_tool: DataFrame, use_windows: bool = False
) -> DataFrame:
    """Return each claim number's first and last published medical estimate, sorted by claim number.

    Ties produce the cross product of first and last publishes. ``use_windows`` selects an
    alternative implementation with the same results; see ``first_last_per_key``.
    """
    first_last = first_last_per_key(
        publishes(reserving_tool),
        keys=["claim_number"],
        time="entered_on",
        values=["medical_amount"],
        row_id="reserving_tool_id",
        use_windows=use_windows,
    )
    amount_cols = ["first_medical_amount", "last_medical_amount"]
    return repeat_rows_with_shuffle(
        first_last, "copies", order=["claim_number", *amount_cols]
    ).select(
        "claim_number",
        col("first_entered_on").alias("first_publish_date"),
        col("last_entered_on").alias("last_publish_date"),
        *amount_cols,
    )


def publish_span(reserving_tool: DataFrame) -> DataFrame:
    """Return calendar days between each claim number's first and last publish, longest first."""
    return (
        reserving_tool.where(col("is_published") & col("claim_number").isNotNull())
        .groupBy("claim_number")
        .agg(
            F.min("entered_on").alias("first_publish_date"),
            F.max("entered_on").alias("last_publish_date"),
        )
        .withColumn(
            "difference",
            calendar_days_between("first_publish_date", "last_publish_date"),
        )
        .orderBy(desc_nulls_last("difference"), "claim_number")
    )


def publish_timeline(reserving_tool: DataFrame) -> DataFrame:
    """Return each publish with its medical estimate change and its claim number's date range."""
    medical_change = (col("medical_amount") - col("previous_amount")).cast(MONEY_TOTAL)
    return (
        OrderedGroups.of(publishes(reserving_tool), ["claim_number"], PUBLISH_ORDER)
        .with_previous("previous_amount", col("medical_amount"))
        .with_range("first_publish_date", "last_publish_date", col("entered_on"))
        .to_frame()
        .select(
            "reserving_tool_id",
            "claim_number",
            "entered_on",
            "first_publish_date",
            "last_publish_date",
            medical_change.alias("medical_change"),
        )
    )


def publish_reconciliation(
    reserving_tool: DataFrame,
    reserve: DataFrame,
    claimant: DataFrame,
    claim: DataFrame,
    claim_codes: DataFrame,
) -> DataFrame:
    """Reconcile each claim number's latest published medical estimate with its booked reserves."""
    latest_estimates = (
        publishes(reserving_tool)
        .groupBy("claim_number")
        .agg(
            max_by("medical_amount", struct(*PUBLISH_ORDER)).alias("published_medical")
        )
    )
    medical = with_reserve_bucket(reserve, claim_codes).where(
        col("bucket") == MEDICAL_BUCKET
    )
    booked_totals = (
        compute_claim_totals(medical, claimant)
        .join(claim.where(col("claim_number").isNotNull()), "claim_id")
        .groupBy("claim_number")
        .agg(money_sum("total_amount").alias("booked_medical"))
    )
    gap = (zero_if_null("published_medical") - zero_if_null("booked_medical")).cast(
        MONEY_TOTAL
    )
    return latest_estimates.join(booked_totals, "claim_number", "full").withColumn(
        "gap", gap
    )


def as_of_snapshot(
    claim: DataFrame, reserving_tool: DataFrame, claim_log: DataFrame, as_of: date | str
) -> DataFrame:
    """Return each claim's latest publish and assignment times on or before the ``as_of`` date."""
    cutoff_date = as_date(as_of)
    published = publishes(reserving_tool).where(
        col("entered_on").cast("date") <= cutoff_date
    )
    assigned = assignments(claim_log).where(
        col("assigned_date").cast("date") <= cutoff_date
    )
    last_publishes = stage_table(
        published.groupBy("claim_number").agg(F.max("entered_on")), LAST_PUBLISHES
    )
    last_assignments = stage_table(
        assigned.groupBy("claim_id").agg(F.max("assigned_date")), LAST_ASSIGNMENTS
    )
    return (
        skew_join(
            claim,
            last_publishes.read(),
            ["claim_number"],
            "left",
            spread_by=["claim_id"],
        )
        .join(last_assignments.read(), "claim_id", "left")
        .select(
            "claim_id", "claim_number", "last_published_date", "examiner_assigned_date"
        )
    )
