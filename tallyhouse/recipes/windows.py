"""Window calculations and sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from tallyhouse.claims.terms import claimant_totals
from tallyhouse.operators.groups import (
    repeat_rows_with_shuffle,
    first_last_per_key,
    latest_per_key,
    share_of_total,
)
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.ratings.terms import review_rows, reviews
from tallyhouse.sources.tables import read_table


def changes_with_claimant_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``MIN`` and ``MAX OVER (PARTITION BY)``: add each claimant's first and last entry times."""
    reserve = read_table(spark, data_dir, "reserve")
    changes = reserve.select("reserve_id", "claimant_id", "entered_on")
    groups = OrderedGroups.of(changes, ["claimant_id"], ["reserve_id"])
    return groups.with_range(
        "first_entered_on", "last_entered_on", col("entered_on")
    ).to_frame()


def latest_worksheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join on ``MAX``: return the latest worksheets per claim number, including ties."""
    worksheets = read_table(spark, data_dir, "reserving_tool")
    projected_df = worksheets.select(
        "reserving_tool_id", "claim_number", "entered_on", "is_published"
    )
    return latest_per_key(projected_df, ["claim_number"], "entered_on")


def first_and_last_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join on ``MIN`` and ``MAX``: pair each user's first and last reviews, including ties."""
    activity = read_table(spark, data_dir, "activity")
    ratings = reviews(activity, "user_id", "created_at", "rating")
    raw_reviews = review_rows(activity)
    first_last_pairs = first_last_per_key(
        ratings,
        ["user_id"],
        "created_at",
        ["rating"],
        row_id="event_id",
        probe=raw_reviews,
    )
    return repeat_rows_with_shuffle(first_last_pairs, "copies").drop("copies")


def claimant_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio to group total: compute each claimant's share of the reserves on their claim."""
    claimants = read_table(spark, data_dir, "claimant").select(
        "claimant_id", "claim_id"
    )
    totals = claimants.join(
        claimant_totals(read_table(spark, data_dir, "reserve")), "claimant_id"
    )
    return share_of_total(
        totals, ["claim_id"], "total_amount", ["claimant_id"], probe=claimants
    )


def changes_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ORDER BY``: sort changes by descending amount. The id tiebreaker avoids partition skew."""
    changes = read_table(spark, data_dir, "reserve").select(
        "reserve_id", "reserve_amount"
    )
    return changes.orderBy(desc_nulls_last("reserve_amount"), "reserve_id")


def largest_changes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``TOP`` or ``LIMIT``: return the largest changes using per-task top-k, with no full sort."""
    return changes_by_amount(spark, data_dir).limit(k)
