"""Monthly reserve rollforward from opening to closing balance for each examiner.

Reserve changes and assignments are pre-aggregated by month before any join or window. This limits
skew: even a hot claimant, claim or examiner key contributes at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyhouse.claims.terms import assignments, money_sum
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.sources.schemas import MONEY_TOTAL

_MOVEMENT_COLUMNS = ("booked", "transferred_in", "transferred_out")


def build_reserve_rollforward(
    reserve: DataFrame, claimant: DataFrame, claim_log: DataFrame
) -> DataFrame:
    """Return each examiner's balances and movements for every month with a movement, even of 0.

    A claim is attributed for the whole month to its latest examiner as of month end, or to a null
    examiner if unassigned. On reassignment, its prior balance is transferred to the new examiner.
    Changes without a timestamp or a claim are excluded, and null amounts are treated as 0.
    """
    monthly_totals = (
        _compute_movements(_aggregate_claim_months(reserve, claimant, claim_log))
        .groupBy("examiner_code", "month")
        .agg(*(zero_if_null(money_sum(name)).alias(name) for name in _MOVEMENT_COLUMNS))
    )
    net_change = col("booked") + col("transferred_in") - col("transferred_out")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("examiner_code").orderBy("month")
    )
    return monthly_totals.withColumn(
        "closing_balance", closing_balance.cast(MONEY_TOTAL)
    ).select(
        "examiner_code",
        "month",
        (col("closing_balance") - net_change)
        .cast(MONEY_TOTAL)
        .alias("opening_balance"),
        *_MOVEMENT_COLUMNS,
        "closing_balance",
    )


def _aggregate_claim_months(
    reserve: DataFrame, claimant: DataFrame, claim_log: DataFrame
) -> DataFrame:
    """Return the ``booked`` total and latest ``assignment`` per claim and month (null if none)."""
    monthly_bookings = (
        reserve.where(col("entered_on").isNotNull())
        .groupBy("claimant_id", month_start("entered_on").alias("month"))
        .agg(zero_if_null(money_sum("reserve_amount")).alias("booked"))
        .join(claimant.where(col("claim_id").isNotNull()), "claimant_id")
        .select("claim_id", "month", "booked")
    )
    assignment_events = assignments(claim_log).select(
        "claim_id",
        month_start("assigned_date").alias("month"),
        struct("assigned_date", "examiner").alias("assignment"),
    )
    return (
        monthly_bookings.unionByName(assignment_events, allowMissingColumns=True)
        .groupBy("claim_id", "month")
        .agg(
            money_sum("booked").alias("booked"), F.max("assignment").alias("assignment")
        )
    )


def _compute_movements(claim_months: DataFrame) -> DataFrame:
    """Compute each claim's monthly movements for its current and previous examiner."""
    claim_window = Window.partitionBy("claim_id").orderBy("month")
    cumulative_window = claim_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = claim_window.rowsBetween(Window.unboundedPreceding, -1)
    history = claim_months.select(
        "month",
        "booked",
        F.max("assignment").over(cumulative_window)["examiner"].alias("holder"),
        F.max("assignment").over(preceding_window)["examiner"].alias("former"),
        F.sum("booked").over(preceding_window).alias("balance"),
    )
    transfer_amount = when(~col("holder").eqNullSafe(col("former")), col("balance"))
    entries = array(
        _entry("holder", booked=col("booked"), transferred_in=transfer_amount),
        _entry("former", transferred_out=transfer_amount),
    )
    return history.select("month", inline(entries)).dropna(
        how="all", subset=list(_MOVEMENT_COLUMNS)
    )


def _entry(examiner_col: str, **amounts: Column) -> Column:
    movements = (
        amounts.get(name, lit(None)).cast(MONEY_TOTAL).alias(name)
        for name in _MOVEMENT_COLUMNS
    )
    return struct(col(examiner_col).alias("examiner_code"), *movements)
