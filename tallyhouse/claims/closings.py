"""Kaplan-Meier estimates of how long claims stay open.

Averaging only closed claims understates an office's time to close, because its slowest claims are
still open. Those claims are *right-censored*: they count as open for the period observed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    product,
    to_date,
)

from tallyhouse.claims.terms import select_examiners
from tallyhouse.functions.dates import as_date, calendar_days_between
from tallyhouse.functions.text import matches

# The change log's field name for claim status, and its values for closed and void.
STATUS_FIELD = "ClaimStatusID"
CLOSING_STATUSES = ("3", "4")


def compute_time_to_close(
    claim: DataFrame, claim_log: DataFrame, staff: DataFrame, as_of: date | str
) -> DataFrame:
    """Estimate the share of claims still open (``open_share``) per office and observed duration.

    ``at_risk`` counts the office's claims that lasted at least ``days_open``. Claims whose examiner
    is unknown or has no office are grouped under a null ``office_id``.
    """
    counts = (
        compute_claim_durations(claim, claim_log, as_of)
        .join(select_examiners(staff, "office_id"), "examiner_code", "left")
        .groupBy("office_id", "days_open")
        .agg(count("*").alias("ended"), count_if("is_closed").alias("closed_count"))
    )
    # Window partitions stay small: at most one row per day, however many claims an office has.
    office_window = Window.partitionBy("office_id")
    closed_count = col("closed_count")
    at_risk = F.sum("ended").over(office_window.orderBy(desc("days_open")))
    open_share = product(1 - closed_count / col("at_risk")).over(
        office_window.orderBy("days_open")
    )
    return counts.withColumn("at_risk", at_risk).select(
        "office_id",
        "days_open",
        "at_risk",
        closed_count,
        (col("ended") - closed_count).alias("censored_count"),
        open_share.alias("open_share"),
    )


def compute_claim_durations(
    claim: DataFrame, claim_log: DataFrame, as_of: date | str
) -> DataFrame:
    """Return claims opened by ``as_of``, with ``days_open`` and ``is_closed`` as of that date.

    The close date is the first date, on or after the open date, on which the log shows the claim as
    closed or void. Later reopenings are ignored.
    """
    as_of_date = lit(as_date(as_of))
    open_date = to_date("opened_on")
    close_date = array_min(F.filter("closing_days", lambda day: day >= open_date))
    observed_claims = claim.where(open_date <= as_of_date)
    return observed_claims.join(
        _get_closing_dates(claim_log, as_of_date), "claim_id", "left"
    ).select(
        *claim.columns,
        calendar_days_between(open_date, coalesce(close_date, as_of_date)).alias(
            "days_open"
        ),
        close_date.isNotNull().alias("is_closed"),
    )


def _get_closing_dates(claim_log: DataFrame, as_of_date: Column) -> DataFrame:
    """Collect each claim's distinct closing dates. Deduplicating by date bounds the array size."""
    entry_date = to_date("entry_date")
    is_closing = matches("field_name", STATUS_FIELD) & col("new_value").isin(
        *CLOSING_STATUSES
    )
    by_claim = claim_log.where(is_closing & (entry_date <= as_of_date)).groupBy(
        col("pk").alias("claim_id")
    )
    return by_claim.agg(collect_set(entry_date).alias("closing_days"))
