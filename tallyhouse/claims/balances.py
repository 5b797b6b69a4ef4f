"""Running balances, limit breaches and duplicate entries over time-ordered reserve changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyhouse.claims.terms import select_examiners, with_claim
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.sources.schemas import MONEY_TOTAL

_ENTRY_ORDER = ("entered_on", "reserve_id")
_DUPLICATE_KEYS = ("claimant_id", "reserve_type_id", "reserve_amount", "entered_by")


def compute_running_balance(reserve: DataFrame) -> DataFrame:
    """Compute each claimant's ``balance`` after every dated change. Null amounts count as 0."""
    balances = _with_balance(_group_by_claimant(reserve))
    return balances.select("reserve_id", "claimant_id", "entered_on", "balance")


def find_limit_breaches(
    reserve: DataFrame, claimant: DataFrame, claim: DataFrame, staff: DataFrame
) -> DataFrame:
    """Find changes that took a claimant's balance from below the examiner's limit to or over it."""
    limits = (
        with_claim(claimant, claim, "examiner_code")
        .join(select_examiners(staff, "reserve_limit"), "examiner_code")
        .select("claimant_id", "examiner_code", "reserve_limit")
    )
    balance = col("balance")
    amount = col("reserve_amount")
    limit = col("reserve_limit")
    changes = _group_by_claimant(reserve)
    increases = _with_balance(changes).where(amount > 0)
    return (
        salted_join(
            increases, limits, changes.keys, spread_by=["reserve_id"], hot=changes.hot
        )
        .where((balance - amount < limit) & (balance >= limit))
        .select(
            "reserve_id", "claimant_id", "examiner_code", "entered_on", balance, limit
        )
    )


def _group_by_claimant(reserve: DataFrame) -> OrderedGroups:
    valid_changes = reserve.where(
        col("claimant_id").isNotNull() & col("entered_on").isNotNull()
    )
    return OrderedGroups.of(valid_changes, ["claimant_id"], _ENTRY_ORDER)


def _with_balance(changes: OrderedGroups) -> DataFrame:
    return (
        changes.with_running_total("balance", col("reserve_amount"))
        .to_frame()
        .withColumn("balance", zero_if_null("balance").cast(MONEY_TOTAL))
    )


def find_duplicate_entries(reserve: DataFrame, within_seconds: float = 60) -> DataFrame:
    """Find changes repeating a claimant, type, amount and user at most ``within_seconds`` later."""
    valid_changes = reserve.dropna(subset=[*_DUPLICATE_KEYS, "entered_on"])
    window_end = col("previous.entered_on") + timedelta(seconds=within_seconds)
    return (
        OrderedGroups.of(valid_changes, _DUPLICATE_KEYS, _ENTRY_ORDER)
        .with_previous("previous", struct(*_ENTRY_ORDER))
        .to_frame()
        .where(col("entered_on") <= window_end)
        .select(
            "reserve_id",
            col("previous.reserve_id").alias("previous_reserve_id"),
            "claimant_id",
            "reserve_amount",
        )
    )
