"""Rating reports: listings, averages and rankings.

Listings use event id as a sort tiebreaker, which spreads a heavily reviewed title across tasks.
Averages pre-aggregate reviews by id before joining any text columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, desc_nulls_last, when

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.text import joined
from tallyhouse.operators.groups import repeat_rows_with_shuffle, top_k_per_group
from tallyhouse.operators.joins import skew_join
from tallyhouse.ratings.terms import (
    mean_rating,
    rating_rollup_aggregates,
    rating_aggregates,
    review_rows,
    reviews,
    rounded_mean_rating,
)
from tallyhouse.sources.schemas import RATING


def reviews_by_title(series: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the title and rating for every review of a known series, ordered by title."""
    df = _with_title(reviews(activity, "series_id", "rating"), series, activity)
    return df.orderBy("title", "event_id").select("title", "rating")


def reviews_by_reviewer(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the reviewer's name and rating for every review by a known account."""
    df = _with_reviewer_name(reviews(activity, "user_id", "rating"), accounts, activity)
    return df.select("first_name", "last_name", "rating")


def review_details(
    series: DataFrame, activity: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return every review with its series title and the reviewer's full name, ordered by title."""
    df = _with_reviewer_name(
        reviews(activity, "series_id", "user_id", "rating"), accounts, activity
    )
    return (
        _with_title(df, series, activity)
        .orderBy("title", "event_id")
        .select(
            "title", "rating", joined(" ", "first_name", "last_name").alias("reviewer")
        )
    )


def _with_title(df: DataFrame, series: DataFrame, activity: DataFrame) -> DataFrame:
    titles = series.select(col("id").alias("series_id"), "title")
    probe = review_rows(activity)
    return skew_join(df, titles, ["series_id"], spread_by=["event_id"], probe=probe)


def _with_reviewer_name(
    df: DataFrame, accounts: DataFrame, activity: DataFrame
) -> DataFrame:
    names = accounts.select(col("id").alias("user_id"), "first_name", "last_name")
    return skew_join(
        df, names, ["user_id"], spread_by=["event_id"], probe=review_rows(activity)
    )


def unreviewed_series(series: DataFrame, activity: DataFrame) -> DataFrame:
    """Return a series title once if it has no reviews, or once per review with a null rating."""
    # Only the existence of rated reviews matters, so they reduce to one row per series pre-shuffle.
    unrated_event = when(col("rating").isNull(), col("event_id"))
    unrated_counts = (
        review_rows(activity)
        .groupBy(col("series_id").alias("id"))
        .agg(count_distinct(unrated_event).alias("mentions"))
    )
    repeat_counts = series.join(unrated_counts, "id", "left").fillna(1, ["mentions"])
    return repeat_rows_with_shuffle(
        repeat_counts.select("id", "title", "mentions"), "mentions"
    ).select(col("title").alias("unreviewed_series"))


def title_average(series: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the unrounded mean rating per title, lowest first, merging series that share a title."""
    return (
        _series_totals(series, activity)
        .groupBy("title")
        .agg(*rating_rollup_aggregates())
        .select("title", mean_rating().alias("avg_rating"))
        .orderBy("avg_rating", "title")
    )


def genre_average(series: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the mean rating per genre, rounded to two decimal places, highest first."""
    return (
        _series_totals(series, activity)
        .groupBy("genre")
        .agg(*rating_rollup_aggregates())
        .select("genre", rounded_mean_rating().alias("avg_rating"))
        .orderBy(desc_nulls_last("avg_rating"), "genre")
    )


def top_per_genre(
    series: DataFrame, activity: DataFrame, k: int = 5, min_ratings: int = 10
) -> DataFrame:
    """Return each genre's top ``k`` series that meet ``min_ratings``, breaking ties by lower id."""
    eligible_series = (
        _series_totals(series, activity)
        .where(col("rating_count") >= min_ratings)
        .withColumn("avg_rating", mean_rating())
    )
    top_series = top_k_per_group(
        eligible_series, ["genre"], [desc("avg_rating"), "series_id"], k
    )
    return top_series.select(
        "genre", "place", "series_id", "title", "rating_count", "avg_rating"
    )


def _series_totals(series: DataFrame, activity: DataFrame) -> DataFrame:
    totals = (
        reviews(activity, "series_id", "rating")
        .groupBy("series_id")
        .agg(*rating_aggregates())
    )
    return totals.join(series.withColumnRenamed("id", "series_id"), "series_id")


def reviewer_stats(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Return rating statistics and a status per reviewer name, highest mean rating first.

    Accounts with the same name are grouped together. Statistics are 0 for names without ratings.
    A name is ``active`` if it has any review, rated or not.
    """
    per_account = (
        reviews(activity, "user_id", "rating")
        .groupBy(col("user_id").alias("id"))
        .agg(
            *rating_aggregates(),
            F.max("rating").alias("highest"),
            F.min("rating").alias("lowest"),
        )
    )
    return (
        accounts.join(per_account, "id", "left")
        .groupBy("first_name", "last_name")
        .agg(
            *rating_rollup_aggregates(),
            F.max("highest").alias("highest"),
            F.min("lowest").alias("lowest"),
        )
        .orderBy(mean_rating().desc_nulls_last(), "first_name", "last_name")
        .select(
            "first_name",
            "last_name",
            col("rating_count").alias("count"),
            zero_if_null("highest").cast(RATING).alias("max_rating"),
            zero_if_null("lowest").cast(RATING).alias("min_rating"),
            zero_if_null(rounded_mean_rating())
            .cast("decimal(3,2)")
            .alias("avg_rating"),
            when(col("review_count") > 0, "active")
            .otherwise("inactive")
            .alias("status"),
        )
    )
