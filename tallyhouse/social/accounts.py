"""Sign-up, posting and engagement metrics for accounts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tallyhouse.functions.dates import (
    month_start,
    calendar_months_between,
    weekday_name,
)
from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.operators.joins import skew_join
from tallyhouse.social.terms import (
    FOLLOW_KEYS,
    latest_event_is_follow,
    follow_events,
    like_rows,
    likes,
)

ENGAGEMENT_COUNTS = (
    "photo_count",
    "likes_given",
    "likes_received",
    "followers",
    "followees",
    "mutuals",
)


def oldest_users(accounts: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` earliest sign-ups, with null timestamps first and ties broken by lowest id."""
    return (
        accounts.orderBy(asc_nulls_first("created_at"), "id")
        .limit(k)
        .select("id", "username")
    )


def signup_weekdays(accounts: DataFrame) -> DataFrame:
    """Count sign-ups by day of the week, busiest first."""
    return (
        accounts.groupBy(weekday_name("created_at").alias("day"))
        .agg(F.count("*").alias("num_of_users"))
        .orderBy(desc("num_of_users"), "day")
    )


def users_without_photos(accounts: DataFrame, photos: DataFrame) -> DataFrame:
    """Return accounts that have no photos."""
    owners = photos.select(col("user_id").alias("id")).distinct()
    return accounts.join(owners, "id", "left_anti").select("id", "username")


def posts_per_user(photos: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row with total photos divided by total accounts (null if there are no accounts)."""
    account_count = accounts.agg(F.count("*")).scalar()
    photo_count_df = photos.agg(F.count("*").alias("photo_count"))
    return photo_count_df.select(
        safe_divide(col("photo_count"), account_count).alias("avg")
    )


def signup_retention(
    accounts: DataFrame, activity: DataFrame, photos: DataFrame
) -> DataFrame:
    """Compute monthly retention by sign-up cohort. Users with any event or post count as active."""
    user_cohorts = accounts.where(col("created_at").isNotNull()).select(
        col("id").alias("user_id"), month_start("created_at").alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    events = activity.select("user_id", "created_at").union(
        photos.select("user_id", "created_at")
    )
    return (
        events.select("user_id", month_start("created_at").alias("active_month"))
        .distinct()
        .join(user_cohorts, "user_id")
        .where(col("active_month") >= col("cohort_month"))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "active_month").alias(
                "month_offset"
            ),
        )
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", safe_divide(col("active_users"), col("cohort_size")))
    )


def engagement(
    accounts: DataFrame, photos: DataFrame, activity: DataFrame
) -> DataFrame:
    """Count photos, likes given and received, followers, followees and mutual follows per account.

    Photos, likes and follows are mapped to partial counts for the accounts involved, then unioned
    and summed in a single aggregation.
    """
    photo_counts = photos.select("user_id", lit(1).alias("photo_count"))
    partial_counts = [
        photo_counts,
        _like_engagement_counts(photos, activity),
        _follow_engagement_counts(activity),
    ]
    totals = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts)
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in ENGAGEMENT_COUNTS))
    )
    profiles = accounts.select(col("id").alias("user_id")).join(
        totals, "user_id", "left"
    )
    return profiles.select(
        "user_id", *(zero_if_null(name).alias(name) for name in ENGAGEMENT_COUNTS)
    )


def _engagement_struct(user_id_col: str, **counts: Column) -> Column:
    count_cols = (count.cast("int").alias(name) for name, count in counts.items())
    return struct(col(user_id_col).alias("user_id"), *count_cols)


def _like_engagement_counts(photos: DataFrame, activity: DataFrame) -> DataFrame:
    owners = photos.select(
        col("id").alias("photo_id"), col("user_id").alias("owner_id")
    )
    likes_with_owners = skew_join(
        likes(activity),
        owners,
        ["photo_id"],
        spread_by=["user_id"],
        probe=like_rows(activity),
    )
    liker_counts = _engagement_struct(
        "user_id", likes_given=lit(1), likes_received=lit(0)
    )
    owner_counts = _engagement_struct(
        "owner_id", likes_given=lit(0), likes_received=lit(1)
    )
    return likes_with_owners.select(inline(array(liker_counts, owner_counts)))


def _follow_engagement_counts(activity: DataFrame) -> DataFrame:
    """Aggregate both directions of each pair together to count mutuals without a self-join."""
    is_low_to_high = col("follower_id") < col("followee_id")
    pairs = (
        follow_events(activity)
        .groupBy(least(*FOLLOW_KEYS).alias("low"), greatest(*FOLLOW_KEYS).alias("high"))
        .agg(
            latest_event_is_follow(is_low_to_high).alias("up"),
            latest_event_is_follow(~is_low_to_high).alias("down"),
        )
    )
    low_follows = col("up")
    high_follows = col("down")
    low_counts = _engagement_struct(
        "low",
        followers=high_follows,
        followees=low_follows,
        mutuals=low_follows & high_follows,
    )
    high_counts = _engagement_struct(
        "high",
        followers=low_follows,
        followees=high_follows,
        mutuals=low_follows & high_follows,
    )
    return pairs.select(inline(array(low_counts, high_counts)))
