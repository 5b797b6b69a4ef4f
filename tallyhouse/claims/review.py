"""Reserve review report: open claims that require supervisor review."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from tallyhouse.claims.reserves import pivot_by_bucket
from tallyhouse.claims.terms import (
    BUCKETS,
    REPORTING_LINE,
    codes,
    get_code_lookup,
    is_open,
    money_sum,
    with_claim,
)
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.text import joined, matches
from tallyhouse.operators.groups import repeat_rows_with_shuffle
from tallyhouse.operators.hierarchy import with_ancestors
from tallyhouse.plans.sizing import broadcast_if_small

# Examiner columns required to evaluate the review policy.
_AUTHORITY_COLUMNS = ("examiner_code", "office_desc", "reserve_limit")
# Grouping keys for a report row. All other descriptive columns are determined by the examiner.
_LINE_KEYS = (
    "claim_number",
    *_AUTHORITY_COLUMNS,
    "claim_status_desc",
    "claimant_name",
    "reopened_date",
    "claimant_type_desc",
)
_REPORT_COLUMNS = (
    "claim_number",
    "office_desc",
    *(
        f"{role}_{field}"
        for field in ("code", "title", "name")
        for role in REPORTING_LINE
    ),
    "claim_status_desc",
    "claimant_name",
    "reopened_date",
    "claimant_type_desc",
    "state",
    "reserve_limit",
    *BUCKETS.values(),
)


@dataclass(frozen=True)
class ReviewPolicy:
    """Rules that flag a claimant for review. Name matching ignores case and trailing spaces.

    Only the listed offices are reviewed. In ``limit_offices``, total reserves are compared with the
    examiner's reserve limit. In ``threshold_offices``, buckets are compared with fixed thresholds.
    """

    always_reviewed_types: Sequence[str] = ("First Aid", "Medical Only")
    limit_offices: Sequence[str] = ("San Diego",)
    threshold_offices: Sequence[str] = ("Sacramento", "San Francisco")
    medical_threshold: Decimal = Decimal(800)
    expense_threshold: Decimal = Decimal(100)

    def covers_office(self) -> Column:
        """Return whether an office is included in the review."""
        return matches("office_desc", *self.limit_offices, *self.threshold_offices)

    def needs_review(self) -> Column:
        """Return whether a report row matches any review rule, treating null buckets as 0."""
        amounts = {name: zero_if_null(name) for name in BUCKETS.values()}
        at_limit = sum(amounts.values()) >= col("reserve_limit")
        over_threshold = (
            (amounts["medical"] > self.medical_threshold)
            | (amounts["expense"] > self.expense_threshold)
            | (amounts["td"] + amounts["pd"] + amounts["rehab"] > 0)
        )
        return (
            matches("claimant_type_desc", *self.always_reviewed_types)
            | (matches("office_desc", *self.limit_offices) & at_limit)
            | (matches("office_desc", *self.threshold_offices) & over_threshold)
        )


DEFAULT_POLICY = ReviewPolicy()


def build_reserve_review(
    reserve: DataFrame,
    claimant: DataFrame,
    claim: DataFrame,
    staff: DataFrame,
    claim_codes: DataFrame,
    policy: ReviewPolicy = DEFAULT_POLICY,
    repeat_per_claimant: bool = True,
) -> DataFrame:
    """Return open claimants flagged by the policy, with reserves by bucket and the reporting line.

    Claimants with identical descriptive columns are aggregated into one row. By default, each row
    is repeated once per claimant under its claim number, flagged or not, so rows with a null claim
    number are dropped. Set ``repeat_per_claimant=False`` to return each row once.

    Reserve changes are pre-aggregated to one row per claimant before any join, and the wide staff
    columns are joined after the last shuffle.
    """
    hierarchy = _get_reporting_lines(staff, claim_codes).where(policy.covers_office())
    examiner_limits = broadcast_if_small(
        hierarchy.select(*_AUTHORITY_COLUMNS), staff, claim_codes
    )
    full_name = joined(
        ", ", "last_name", trim(joined(" ", "first_name", "middle_name"))
    )
    eligible_claimants = (
        with_claim(claimant.where(is_open()), claim, "claim_number", "examiner_code")
        .join(examiner_limits, "examiner_code")
        .join(get_code_lookup(claim_codes, "claimant_type"), "claimant_type_id")
        .join(get_code_lookup(claim_codes, "claim_status"), "claim_status_id")
        .withColumn("claimant_name", full_name)
    )
    report = (
        pivot_by_bucket(reserve, claim_codes)
        .join(eligible_claimants, "claimant_id")
        .groupBy(*_LINE_KEYS)
        .agg(*(money_sum(bucket).alias(bucket) for bucket in BUCKETS.values()))
        .where(policy.needs_review())
    )
    if repeat_per_claimant:
        claimant_counts = _count_claimants_per_claim_number(claimant, claim)
        report = repeat_rows_with_shuffle(
            report.join(claimant_counts, "claim_number"), "claimants"
        )
    staff_details = broadcast_if_small(
        hierarchy.drop("office_desc", "reserve_limit"), staff, claim_codes
    )
    return report.join(staff_details, "examiner_code").select(*_REPORT_COLUMNS)


def _get_reporting_lines(staff: DataFrame, claim_codes: DataFrame) -> DataFrame:
    """Join examiners to their supervisor, manager and office, dropping those missing any."""
    employees = staff.withColumnsRenamed(
        {"user_name": "code", "last_first_name": "name"}
    )
    offices = codes(claim_codes, "office").select("office_id", "office_desc", "state")
    return (
        with_ancestors(employees, "code", "supervisor", REPORTING_LINE)
        .join(offices, col("examiner_office_id") == col("office_id"))
        .withColumnRenamed("examiner_reserve_limit", "reserve_limit")
    )


def _count_claimants_per_claim_number(
    claimant: DataFrame, claim: DataFrame
) -> DataFrame:
    claimant_counts = claimant.groupBy("claim_id").count()
    claims_with_counts = claim.join(claimant_counts, "claim_id")
    return claims_with_counts.groupBy("claim_number").agg(
        F.sum("count").alias("claimants")
    )
