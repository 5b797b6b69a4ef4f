"""Home feeds: the latest photos from each account's followees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.groups import top_k_per_group
from tallyhouse.operators.joins import salted_join
from tallyhouse.plans.checkpoints import materialize
from tallyhouse.plans.hot_keys import find_hot_keys
from tallyhouse.social.terms import follow_events, likes, live_follows


def home_feed(
    accounts: DataFrame, photos: DataFrame, activity: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` latest photos from each account's followees, breaking ties by lowest id.

    Photos with a null timestamp are excluded. Each row includes the photo's ``total_likes`` and a
    ``liked`` flag for the viewing account.

    Only the ``k`` followees who posted most recently can appear in a feed, each with at most ``k``
    photos. Ranking followees by their latest photo first therefore limits the final ranking to
    ``k * k`` candidates per account.
    """
    newest_first = [desc("posted_at"), "photo_id"]
    recent_photos = materialize(
        _latest_photos_per_account(accounts, photos, activity, k)
    )
    column_mapping = {"follower_id": "user_id", "followee_id": "owner_id"}
    hot_keys = find_hot_keys(
        follow_events(activity).withColumnsRenamed(column_mapping), ["owner_id"]
    )

    def select_feed_photos(
        follows: DataFrame, candidate_photos: DataFrame
    ) -> DataFrame:
        joined_df = salted_join(
            follows, candidate_photos, ["owner_id"], spread_by=["user_id"], hot=hot_keys
        )
        return top_k_per_group(joined_df, ["user_id"], newest_first, k)

    latest_per_owner = recent_photos.where(col("place") == 1).select(
        "owner_id", "photo_id", "posted_at"
    )
    top_followees = select_feed_photos(
        live_follows(activity).withColumnsRenamed(column_mapping), latest_per_owner
    )
    user_ids = accounts.select(col("id").alias("user_id"))
    feeds = select_feed_photos(
        top_followees.select(*column_mapping.values()).join(
            user_ids, "user_id", "left_semi"
        ),
        recent_photos,
    )
    user_likes = likes(activity).withColumn("liked", lit(True))
    return feeds.join(user_likes, ["user_id", "photo_id"], "left").select(
        "user_id",
        "place",
        "photo_id",
        "owner_id",
        "owner_name",
        "posted_at",
        "total_likes",
        col("liked").isNotNull().alias("liked"),
    )


def _latest_photos_per_account(
    accounts: DataFrame, photos: DataFrame, activity: DataFrame, k: int
) -> DataFrame:
    """Return each account's ``k`` latest photos, enriched before the fan-out to followers."""
    posts = photos.select("id", "user_id", "created_at").toDF(
        "photo_id", "owner_id", "posted_at"
    )
    owners = accounts.select("id", "username").toDF("owner_id", "owner_name")
    return (
        top_k_per_group(
            posts.dropna(), ["owner_id"], [desc("posted_at"), "photo_id"], k
        )
        .join(owners, "owner_id")
        .join(likes(activity).groupBy("photo_id").count(), "photo_id", "left")
        .withColumn("total_likes", zero_if_null("count"))
        .drop("count")
    )
