"""Item-item similarity between series, based on their ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, sqrt, struct

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.pairs import co_occurrences
from tallyhouse.plans.checkpoints import materialize
from tallyhouse.ratings.terms import rating_tenths, review_rows

_MOMENTS = {
    "sum_a": lambda a, b: a,
    "sum_b": lambda a, b: b,
    "sum_aa": lambda a, b: a * a,
    "sum_bb": lambda a, b: b * b,
    "sum_ab": lambda a, b: a * b,
}


def similar_series(activity: DataFrame, min_reviewers: int = 5) -> DataFrame:
    """Return the Pearson correlation for series pairs with at least ``min_reviewers`` in common.

    Uses each reviewer's latest rating of a series. The moments are integers, so zero covariance
    gives exactly 0 and constant ratings give null, with no floating-point error.
    """
    latest_ratings = (
        review_rows(activity)
        .where(col("series_id").isNotNull() & col("rating").isNotNull())
        .groupBy("user_id", "series_id")
        .agg(max_by("rating", struct("created_at", "event_id")).alias("rating"))
    )
    # Pair generation reads this up to three times: to find hot series, to count series and to join.
    latest_ratings = materialize(latest_ratings)
    pairs = co_occurrences(
        latest_ratings, "user_id", "series_id", min_reviewers, rating_tenths(), _MOMENTS
    )
    denominator = sqrt(_scaled_covariance("a", "a") * _scaled_covariance("b", "b"))
    return pairs.select(
        col("item_a").alias("series_a"),
        col("item_b").alias("series_b"),
        col("shared").alias("shared_reviewers"),
        safe_divide(_scaled_covariance("a", "b"), denominator).alias("correlation"),
    )


def _scaled_covariance(x: str, y: str) -> Column:
    """Return the covariance times the squared reviewer count, exact until the cast to double."""
    moments = "shared", f"sum_{x}{y}", f"sum_{x}", f"sum_{y}"
    count, sum_xy, sum_x, sum_y = (col(name).cast("decimal(18,0)") for name in moments)
    return (count * sum_xy - sum_x * sum_y).cast("double")
