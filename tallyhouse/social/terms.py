"""Shared definitions of likes and follows that handle duplicate and out-of-order events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

FOLLOW_KEYS = ("follower_id", "followee_id")
EVENT_ORDER = ("created_at", "event_id")


def like_rows(activity: DataFrame) -> DataFrame:
    """Return like events with a non-null ``photo_id``, including duplicates."""
    return activity.where((col("kind") == "like") & col("photo_id").isNotNull())


def likes(activity: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``photo_id``) pairs from like events."""
    return like_rows(activity).select("user_id", "photo_id").distinct()


def follow_attempts(activity: DataFrame) -> DataFrame:
    """Return all raw follow and unfollow events with an ``is_follow`` flag."""
    return activity.where(col("kind").isin("follow", "unfollow")).select(
        col("user_id").alias("follower_id"),
        "followee_id",
        *EVENT_ORDER,
        (col("kind") == "follow").alias("is_follow"),
    )


def follow_events(activity: DataFrame) -> DataFrame:
    """Return the ``follow_attempts`` between two different users, including duplicates."""
    return follow_attempts(activity).where(col("follower_id") != col("followee_id"))


def latest_event_is_follow(among: Column | None = None) -> Column:
    """Return an aggregate expression for whether the latest event is a follow.

    If ``among`` is given, only events matching that predicate are considered.
    """
    sort_key = struct(*EVENT_ORDER)
    return max_by("is_follow", sort_key if among is None else when(among, sort_key))


def live_follows(activity: DataFrame) -> DataFrame:
    """Return the follower-followee pairs whose latest event is a follow."""
    pairs = (
        follow_events(activity)
        .groupBy(*FOLLOW_KEYS)
        .agg(latest_event_is_follow().alias("is_live"))
    )
    return pairs.where("is_live").select(*FOLLOW_KEYS)
