"""Rating jobs that run against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ratings import models, reports, similarity
from tallyhouse.sources.tables import read_table, read_tables


def by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rating with its series title."""
    return reports.reviews_by_title(
        **read_tables(spark, data_dir, "series", "activity")
    )


def by_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rating with its reviewer's name."""
    return reports.reviews_by_reviewer(
        **read_tables(spark, data_dir, "accounts", "activity")
    )


def detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every review with its series title and the reviewer's full name."""
    return reports.review_details(
        **read_tables(spark, data_dir, "series", "activity", "accounts")
    )


def unreviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series that lack a rating."""
    return reports.unreviewed_series(
        **read_tables(spark, data_dir, "series", "activity")
    )


def title_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating per title, lowest first."""
    return reports.title_average(**read_tables(spark, data_dir, "series", "activity"))


def genre_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating per genre, highest first."""
    return reports.genre_average(**read_tables(spark, data_dir, "series", "activity"))


def top_per_genre(
    spark: SparkSession, data_dir: str, k: int = 5, min_ratings: int = 10
) -> DataFrame:
    """Rank the top-rated series in each genre."""
    tables = read_tables(spark, data_dir, "series", "activity")
    return reports.top_per_genre(**tables, k=k, min_ratings=min_ratings)


def reviewer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics and an active or inactive status for every reviewer name."""
    return reports.reviewer_stats(
        **read_tables(spark, data_dir, "accounts", "activity")
    )


def similar_series(
    spark: SparkSession, data_dir: str, min_reviewers: int = 5
) -> DataFrame:
    """Compute the rating correlation for each pair of series across users who rated both."""
    return similarity.similar_series(
        read_table(spark, data_dir, "activity"), min_reviewers
    )


def predict(
    spark: SparkSession, data_dir: str, learn_before: date | str = "7/1/2019"
) -> DataFrame:
    """Train on earlier reviews and predict the ratings of later ones."""
    return models.predict_ratings(read_table(spark, data_dir, "activity"), learn_before)


def recommend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recommend the top ``k`` series each account has not reviewed, by predicted rating."""
    return models.recommend(
        **read_tables(spark, data_dir, "activity", "series", "accounts"), k=k
    )
