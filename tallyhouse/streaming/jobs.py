"""Entry points for running the streaming jobs against a data directory.

Each job reads unprocessed files, updates its table under ``output_dir`` and returns that table.
Given a trigger ``interval`` such as ``"1 minute"``, it keeps running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.checkpoints import resolve_output_dir
from tallyhouse.sources.tables import (
    read_validated_table,
    read_validated_tables,
    stream_table,
)
from tallyhouse.streaming import claims, ratings, social


def total_incurred(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each claimant's total incurred, flagging totals at or above the examiner's limit."""
    path = f"{resolve_output_dir(spark, output_dir)}/incurred"
    tables = read_validated_tables(spark, data_dir, "claimant", "claim", "staff")
    reserve = stream_table(spark, data_dir, "reserve")
    return claims.total_incurred(reserve, **tables, path=path).run(interval)


def daily_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update daily reserve movements by bucket, applying late data to past days."""
    path = f"{resolve_output_dir(spark, output_dir)}/daily_buckets"
    reserve = stream_table(spark, data_dir, "reserve")
    claim_codes = read_validated_table(spark, data_dir, "claim_codes")
    return claims.daily_buckets(reserve, claim_codes, path).run(interval)


def current_examiner(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each claim's current examiners from the change log."""
    path = f"{resolve_output_dir(spark, output_dir)}/current_examiners"
    return claims.current_examiner(
        stream_table(spark, data_dir, "claim_log"), path
    ).run(interval)


def first_last_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each claim's first and last published medical estimate."""
    path = f"{resolve_output_dir(spark, output_dir)}/first_last_publish"
    reserving_tool = stream_table(spark, data_dir, "reserving_tool")
    return claims.first_last_publish(reserving_tool, path).run(interval)


def series_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each series' rating statistics from deduplicated reviews."""
    path = f"{resolve_output_dir(spark, output_dir)}/series_ratings"
    activity = stream_table(spark, data_dir, "activity")
    series = read_validated_table(spark, data_dir, "series")
    statistics = ratings.series_ratings(activity, series, path).run(interval)
    return statistics.select("series_id", "title", "review_count", "avg_rating")


def signup_guard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream sign-ups into the user table, quarantining those from minors."""
    path = f"{resolve_output_dir(spark, output_dir)}/admitted_users"
    return social.signup_guard(stream_table(spark, data_dir, "accounts"), path).run(
        interval
    )


def follower_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update follower counts, handling duplicate and out-of-order events."""
    path = f"{resolve_output_dir(spark, output_dir)}/follower_counts"
    return social.follower_counts(stream_table(spark, data_dir, "activity"), path).run(
        interval
    )


def capture_unfollows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the unfollow log, correcting it when follows or unfollows arrive late."""
    path = f"{resolve_output_dir(spark, output_dir)}/unfollow_log"
    return social.capture_unfollows(
        stream_table(spark, data_dir, "activity"), path
    ).run(interval)


def photo_likes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each photo's total and first-day like counts from the photo and activity streams."""
    path = f"{resolve_output_dir(spark, output_dir)}/photo_likes"
    photos, activity = (
        stream_table(spark, data_dir, name) for name in ("photos", "activity")
    )
    return social.photo_likes(photos, activity, path).run(interval)


def weekly_hashtags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Update each week's most used hashtags."""
    path = f"{resolve_output_dir(spark, output_dir)}/weekly_top_{k}_hashtags"
    return social.weekly_hashtags(stream_table(spark, data_dir, "photos"), path, k).run(
        interval
    )
