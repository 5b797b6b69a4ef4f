"""Approval routing for claims whose reserves have reached the examiner's limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, sort_array, struct, when

from tallyhouse.claims.terms import compute_claim_totals, is_open
from tallyhouse.operators.hierarchy import ancestry
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import leaves_only_its_result


def route_approvals(
    reserve: DataFrame, claimant: DataFrame, claim: DataFrame, staff: DataFrame
) -> DataFrame:
    """Find the approver for each claim whose open claimants' reserves reach the examiner's limit.

    The approver is the nearest supervisor, ``levels_up`` from the examiner, whose limit exceeds the
    total. Both columns are null if there is none. Examiners never approve their own claims, even if
    the supervisor hierarchy contains a cycle.
    """
    totals = compute_claim_totals(reserve, claimant.where(is_open())).join(
        claim, "claim_id"
    )
    with_approvers = skew_join(
        totals,
        approval_ladders(staff),
        ["examiner_code"],
        spread_by=["claim_id"],
        probe=claim,
    )
    total = col("total_amount")
    approver = get(
        F.filter("ladder", lambda candidate: candidate["reserve_limit"] > total), 0
    )
    return with_approvers.where(total >= col("reserve_limit")).select(
        "claim_id",
        "claim_number",
        "examiner_code",
        total,
        approver["user_name"].alias("approver_code"),
        approver["steps"].alias("levels_up"),
    )


@leaves_only_its_result
def approval_ladders(staff: DataFrame) -> DataFrame:
    """Return the approval chain (``ladder``) for each examiner who has a ``reserve_limit``.

    It lists the supervisors, nearest first, whose limit exceeds that of everyone below them in the
    chain. No other supervisor can be the nearest one with a sufficient limit.
    """
    limits = staff.select("user_name", "reserve_limit").dropna()
    chains = ancestry(staff, "user_name", "supervisor").toDF(
        "examiner_code", "user_name", "steps"
    )
    chain_window = Window.partitionBy("examiner_code").orderBy("steps")
    max_prior_limit = F.max("reserve_limit").over(
        chain_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate = struct("steps", "user_name", "reserve_limit")
    return (
        chains.join(limits, "user_name")
        .withColumn("rung", when(col("reserve_limit") > max_prior_limit, candidate))
        .groupBy("examiner_code")
        .agg(
            F.max(when(col("steps") == 0, col("reserve_limit"))).alias("reserve_limit"),
            sort_array(collect_list("rung")).alias("ladder"),
        )
        .dropna(subset="reserve_limit")
    )
