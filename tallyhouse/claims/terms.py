"""Shared business definitions that keep the claim reports consistent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.text import matches
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.pivot import parent_bucket
from tallyhouse.plans.sizing import broadcast_if_small
from tallyhouse.sources.schemas import MONEY_TOTAL

# The reserve types that reports roll up to; td and pd are temporary and permanent disability.
BUCKETS = {1: "medical", 2: "td", 3: "pd", 4: "rehab", 5: "expense"}
MEDICAL_BUCKET = 1
FATALITY_TYPE = 10

# Claim status IDs, and the reopening reason that is excluded from the open caseload.
OPEN_STATUS = 1
REOPENED_STATUS = 2
EXCLUDED_REOPENING_REASON = 3

# Change log field that records examiner assignments.
EXAMINER_FIELD = "ExaminerCode"

# Reporting hierarchy for a claim; each role supervises the previous one.
REPORTING_LINE = ("examiner", "supervisor", "manager")

# Worksheet amount columns, and the sort keys for a claim's worksheets.
ESTIMATE_COLUMNS = ("medical_amount", "td_amount", "pd_amount", "expense_amount")
PUBLISH_ORDER = ("entered_on", "reserving_tool_id")


def codes(claim_codes: DataFrame, kind: str) -> DataFrame:
    """Return codes of one kind, renaming ID and description to ``<kind>_id``, ``<kind>_desc``."""
    renames = {"code_id": f"{kind}_id", "description": f"{kind}_desc"}
    return (
        claim_codes.where(col("kind") == kind).drop("kind").withColumnsRenamed(renames)
    )


def get_code_lookup(claim_codes: DataFrame, kind: str) -> DataFrame:
    """Return a description lookup table keyed by ``<kind>_id``, broadcast if small."""
    return broadcast_if_small(
        codes(claim_codes, kind).select(f"{kind}_id", f"{kind}_desc")
    )


def select_examiners(staff: DataFrame, *columns: str) -> DataFrame:
    """Return the given staff columns keyed by ``examiner_code``, broadcast if small."""
    return broadcast_if_small(
        staff.select(col("user_name").alias("examiner_code"), *columns)
    )


def with_reserve_bucket(reserve: DataFrame, claim_codes: DataFrame) -> DataFrame:
    """Add ``bucket``, keeping only reserve changes whose type is a bucket or its direct child."""
    bucket = parent_bucket(col("reserve_type_id"), col("parent_id"), BUCKETS).cast(
        "int"
    )
    lookup = codes(claim_codes, "reserve_type").select(
        "reserve_type_id", bucket.alias("bucket")
    )
    return reserve.join(broadcast_if_small(lookup.dropna()), "reserve_type_id")


def is_open() -> Column:
    """Return whether a claimant is open, or reopened with a non-null, non-excluded reason."""
    status = col("claim_status_id")
    reason = col("reopened_reason_id")
    return (status == OPEN_STATUS) | (
        (status == REOPENED_STATUS) & (reason != EXCLUDED_REOPENING_REASON)
    )


def assignments(claim_log: DataFrame) -> DataFrame:
    """Extract dated examiner assignments as ``claim_id``, ``examiner`` and ``assigned_date``."""
    return (
        claim_log.where(matches("field_name", EXAMINER_FIELD))
        .where(col("pk").isNotNull() & col("entry_date").isNotNull())
        .select(
            col("pk").alias("claim_id"),
            col("new_value").alias("examiner"),
            col("entry_date").alias("assigned_date"),
        )
    )


def publishes(reserving_tool: DataFrame) -> DataFrame:
    """Return published worksheets with a non-null claim number and timestamp."""
    has_required_fields = (
        col("claim_number").isNotNull() & col("entered_on").isNotNull()
    )
    return reserving_tool.where(col("is_published") & has_required_fields)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, casting so the decimal type is stable across repeated aggregations."""
    return F.sum(amount).cast(MONEY_TOTAL)


def claimant_totals(reserve: DataFrame) -> DataFrame:
    """Compute ``total_amount`` per claimant. Pre-aggregating avoids join skew from hot keys."""
    return reserve.groupBy("claimant_id").agg(
        money_sum("reserve_amount").alias("total_amount")
    )


def compute_claim_totals(reserve: DataFrame, claimant: DataFrame) -> DataFrame:
    """Compute each claim's ``total_amount`` across all its claimants."""
    return (
        claimant_totals(reserve)
        .join(claimant, "claimant_id")
        .groupBy("claim_id")
        .agg(money_sum("total_amount").alias("total_amount"))
    )


def with_claim(claimant: DataFrame, claim: DataFrame, *columns: str) -> DataFrame:
    """Inner join claimants to their claims, adding the given claim columns."""
    claim_details = claim.select("claim_id", *columns)
    return skew_join(claimant, claim_details, ["claim_id"], spread_by=["claimant_id"])
