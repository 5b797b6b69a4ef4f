"""Photo popularity and like patterns that indicate automated accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from tallyhouse.operators.groups import relational_division
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.similarity import similar_sets
from tallyhouse.social.terms import like_rows, likes


def most_liked_photos(
    photos: DataFrame, activity: DataFrame, accounts: DataFrame, k: int = 1
) -> DataFrame:
    """Return the ``k`` most liked photos with a known owner, breaking ties by lowest id."""
    like_counts = (
        likes(activity)
        .groupBy(col("photo_id").alias("id"))
        .agg(count("*").alias("total"))
    )
    owners = accounts.select(col("id").alias("user_id"), "username")
    return (
        skew_join(
            photos.join(like_counts, "id"),
            owners,
            ["user_id"],
            spread_by=["id"],
            probe=photos,
        )
        .select("id", "image_url", "total", "username")
        .orderBy(desc("total"), "id")
        .limit(k)
    )


def liked_every_photo(
    activity: DataFrame, accounts: DataFrame, photos: DataFrame
) -> DataFrame:
    """Return accounts that liked every photo, ignoring duplicate likes and unknown photos."""
    photo_ids = photos.select(col("id").alias("photo_id"))
    return (
        relational_division(like_rows(activity), "user_id", "photo_id", photo_ids)
        .join(accounts.select(col("id").alias("user_id"), "username"), "user_id")
        .select("username", "user_id", col("item_count").alias("total_likes"))
    )


def similar_likers(
    activity: DataFrame, min_similarity: float = 0.6, min_likes: int = 5
) -> DataFrame:
    """Return user pairs whose liked photos have Jaccard similarity >= ``min_similarity``."""
    pairs = similar_sets(
        likes(activity), "user_id", "photo_id", min_similarity, min_likes
    )
    return pairs.toDF("user_a", "user_b", "similarity")
