"""Hashtag usage, co-occurrence and reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.pairs import co_occurrences
from tallyhouse.social.terms import like_rows


def explode_tags() -> Column:
    """Explode a photo's distinct, non-null tags into ``tag_name`` rows."""
    return explode(array_except("tags", array(lit(None)))).alias("tag_name")


def top_hashtags(photos: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` tags by photo count, breaking ties by ascending name."""
    totals = (
        photos.select(explode_tags()).groupBy("tag_name").agg(count("*").alias("total"))
    )
    return (
        totals.orderBy(desc("total"), "tag_name").limit(k).select("total", "tag_name")
    )


def tag_pairs(photos: DataFrame, min_photos: int = 3) -> DataFrame:
    """Return tag pairs on at least ``min_photos`` photos, with ``lift`` (observed / expected)."""
    pairs = co_occurrences(
        photos.select("id", explode_tags()), "id", "tag_name", min_photos
    )
    tagged_photo_count = photos.agg(
        count_if(exists("tags", lambda tag: tag.isNotNull()))
    ).scalar()
    numerator = col("shared").cast("double") * tagged_photo_count
    denominator = col("groups_a").cast("double") * col("groups_b")
    pairs_with_lift = pairs.select(
        "item_a", "item_b", "shared", numerator / denominator
    )
    return pairs_with_lift.toDF("tag_a", "tag_b", "photo_count", "lift")


def hashtag_reach(
    photos: DataFrame, activity: DataFrame, precision: int = 14
) -> DataFrame:
    """Return each tag's photo count and the approximate distinct count of those photos' likers.

    Each photo's likers are aggregated into a bounded-size HyperLogLog sketch, which ignores
    duplicates, and sketches are merged per tag. The standard error is 0.8% at default precision.
    """
    liker_sketches = (
        like_rows(activity)
        .groupBy(col("photo_id").alias("id"))
        .agg(hll_sketch_agg("user_id", precision).alias("likers"))
    )
    return (
        photos.join(liker_sketches, "id", "left")
        .select(explode_tags(), "likers")
        .groupBy("tag_name")
        .agg(
            count("*").alias("photo_count"),
            zero_if_null(hll_sketch_estimate(hll_union_agg("likers", True))).alias(
                "reach"
            ),
        )
    )
