"""Shared review filters and exact rating statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tallyhouse.functions.numbers import zero_if_null, safe_divide


def review_rows(activity: DataFrame) -> DataFrame:
    """Filter activity to review events, including duplicate deliveries."""
    return activity.where(col("kind") == "review")


def reviews(activity: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated reviews.

    Duplicates are identical, so only ``event_id`` and ``columns`` need to be shuffled.
    """
    return review_rows(activity).select("event_id", *columns).distinct()


def rating_tenths() -> Column:
    """Return the rating in tenths as a long, so sums are exact and do not overflow."""
    return (col("rating") * 10).cast("long")


def rating_aggregates() -> list[Column]:
    """Return the review aggregates used to compute mean ratings."""
    return [
        count("*").alias("review_count"),
        count("rating").alias("rating_count"),
        F.sum(rating_tenths()).alias("tenths"),
    ]


def rating_rollup_aggregates() -> list[Column]:
    """Return the aggregates that roll up multiple rows of ``rating_aggregates``."""
    return [
        zero_if_null(F.sum(name)).alias(name)
        for name in ("review_count", "rating_count", "tenths")
    ]


def mean_rating() -> Column:
    """Compute the unrounded mean from ``rating_aggregates``.

    Equal means produce identical doubles, so ties are preserved.
    """
    return safe_divide(col("tenths"), col("rating_count") * 10)


def rounded_mean_rating() -> Column:
    """Compute the mean from ``rating_aggregates``, rounded to two decimal places.

    Decimal arithmetic ensures that an exact half always rounds up.
    """
    decimal_mean = try_divide(
        col("tenths").cast("decimal(19,0)"), col("rating_count") * 10
    )
    return F.round(decimal_mean, 2).cast("decimal(3,2)")
