"""Workload and reserve aggregations by office, user and reporting line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, grouping, min_by, when

from tallyhouse.claims.terms import (
    REPORTING_LINE,
    with_reserve_bucket,
    compute_claim_totals,
    codes,
    get_code_lookup,
    select_examiners,
    is_open,
    money_sum,
)
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.text import normalize_text, matches
from tallyhouse.operators.groups import top_k_per_group
from tallyhouse.operators.hierarchy import ancestry, with_ancestors
from tallyhouse.plans.sizing import broadcast_if_small


def count_users_per_office(claim_codes: DataFrame, staff: DataFrame) -> DataFrame:
    """Count users per office in descending order, with 0 for offices that have no users.

    Offices whose names differ only in case or trailing spaces are grouped together, using the name
    of the office with the lowest id.
    """
    headcounts = staff.groupBy("office_id").count()
    return (
        codes(claim_codes, "office")
        .join(headcounts, "office_id", "left")
        .groupBy(normalize_text("office_desc"))
        .agg(
            min_by("office_desc", "office_id").alias("office"),
            zero_if_null(F.sum("count")).alias("user_count"),
        )
        .select("office", "user_count")
        .orderBy(desc("user_count"), "office")
    )


def count_changes_per_user(
    reserve: DataFrame, staff: DataFrame, claim_codes: DataFrame, office_id: int
) -> DataFrame:
    """Count reserve changes per user for one office in the office lookup."""
    users = _get_office_users(staff, claim_codes).where(col("office_id") == office_id)
    return (
        reserve.join(
            broadcast_if_small(users, staff, claim_codes), "entered_by", "left_semi"
        )
        .groupBy("entered_by")
        .agg(count("*").alias("reserve_changes"))
    )


def get_office_changes(
    reserve: DataFrame, staff: DataFrame, claim_codes: DataFrame, office_name: str
) -> DataFrame:
    """Return the reserve changes entered in ``office_name``, ignoring case and trailing spaces."""
    users = _get_office_users(staff, claim_codes).where(
        matches("office_desc", office_name)
    )
    changes = reserve.join(broadcast_if_small(users, staff, claim_codes), "entered_by")
    return changes.select("office_desc", *reserve.columns)


def _get_office_users(staff: DataFrame, claim_codes: DataFrame) -> DataFrame:
    users = staff.select(col("user_name").alias("entered_by"), "office_id")
    return users.join(get_code_lookup(claim_codes, "office"), "office_id")


def compute_office_subtotals(
    reserve: DataFrame,
    claimant: DataFrame,
    claim: DataFrame,
    staff: DataFrame,
    claim_codes: DataFrame,
) -> DataFrame:
    """Roll up reserves, change counts and claim counts at ``bucket``, ``office`` and ``all`` level.

    A claim has one office but can span several buckets. Counting it only in its first bucket gives
    distinct claim counts at the higher levels without a distinct aggregation.
    """
    sum_exprs = money_sum("amount").alias("amount"), F.sum("changes").alias("changes")
    first_bucket = F.min("bucket").over(Window.partitionBy("claim_id"))
    claim_bucket_totals = (
        with_reserve_bucket(reserve, claim_codes)
        .groupBy("claimant_id", "bucket")
        .agg(F.sum("reserve_amount").alias("amount"), count("*").alias("changes"))
        .join(claimant, "claimant_id")
        .groupBy("claim_id", "bucket")
        .agg(*sum_exprs)
        .withColumn("is_first", col("bucket") == first_bucket)
    )
    level = when(grouping("office_id") == 1, "all").when(
        grouping("bucket") == 1, "office"
    )
    claim_count = when(grouping("bucket") == 1, count_if("is_first")).otherwise(
        count("*")
    )
    return (
        claim_bucket_totals.join(claim, "claim_id")
        .join(select_examiners(staff, "office_id"), "examiner_code")
        .rollup("office_id", "bucket")
        .agg(
            level.otherwise("bucket").alias("level"),
            *sum_exprs,
            claim_count.alias("claim_count"),
        )
        .select(
            "level",
            "office_id",
            "bucket",
            col("amount").alias("total_amount"),
            col("changes").alias("change_count"),
            "claim_count",
        )
    )


def get_top_claims_per_office(
    reserve: DataFrame,
    claimant: DataFrame,
    claim: DataFrame,
    staff: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Return each office's top ``k`` claims by total reserves, breaking ties by lowest claim id."""
    totals = (
        compute_claim_totals(reserve, claimant)
        .join(claim, "claim_id")
        .join(select_examiners(staff, "office_id"), "examiner_code")
        .dropna(subset=["office_id", "total_amount"])
    )
    top_claims = top_k_per_group(
        totals, ["office_id"], [desc("total_amount"), "claim_id"], k
    )
    return top_claims.select(
        "office_id", "place", "claim_id", "claim_number", "total_amount"
    )


def caseload_by_reporting_line(
    staff: DataFrame, claim: DataFrame, claimant: DataFrame
) -> DataFrame:
    """Count claims and open claimants for each user who has both a supervisor and a manager."""
    users = staff.select(col("user_name").alias("code"), "supervisor")
    open_claimant_counts = claimant.where(is_open()).groupBy("claim_id").count()
    caseloads = (
        claim.join(open_claimant_counts, "claim_id", "left")
        .groupBy("examiner_code")
        .agg(count("*").alias("claim_count"), F.sum("count").alias("open_claimants"))
    )
    return (
        with_ancestors(users, "code", "supervisor", REPORTING_LINE)
        .select(*(f"{role}_code" for role in REPORTING_LINE))
        .join(caseloads, "examiner_code", "left")
        .fillna(0, ["claim_count", "open_claimants"])
    )


def build_org_rollup(
    staff: DataFrame, claim: DataFrame, claimant: DataFrame, reserve: DataFrame
) -> DataFrame:
    """Roll up team size, claims and reserves for each user and their direct and indirect reports.

    Claims are pre-aggregated by examiner, so only one row per user is joined to the hierarchy.
    """
    caseloads = (
        claim.join(compute_claim_totals(reserve, claimant), "claim_id", "left")
        .groupBy(col("examiner_code").alias("node"))
        .agg(count("*").alias("claims"), money_sum("total_amount").alias("amount"))
    )
    return (
        ancestry(staff, "user_name", "supervisor")
        .join(caseloads, "node", "left")
        .groupBy(col("ancestor").alias("user_name"))
        .agg(
            count("*").alias("team_size"),
            zero_if_null(F.sum("claims")).alias("claim_count"),
            zero_if_null(money_sum("amount")).alias("total_amount"),
        )
    )
