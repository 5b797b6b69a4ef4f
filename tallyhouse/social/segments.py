"""Segment accounts as automated, idle, casual or engaged by clustering their activity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p, stddev_pop, when

from tallyhouse.plans.checkpoints import materialize
from tallyhouse.ratings.terms import reviews
from tallyhouse.social.accounts import engagement

FEATURE_COLUMNS = ("photo_count", "likes_given", "followees", "review_count")

# No human likes this fraction of all photos, so a cluster whose mean reaches it is automated.
_AUTOMATED_COVERAGE = 0.5


def account_segments(
    accounts: DataFrame, photos: DataFrame, activity: DataFrame, clusters: int = 6
) -> DataFrame:
    """Return each account's features, k-means ``cluster`` and that cluster's ``segment`` label.

    Count features are log-transformed and scaled to unit variance. The fraction of all photos an
    account likes stays linear, so that a few bots remain separable from many highly active users.
    """
    review_counts = reviews(activity, "user_id").groupBy("user_id").count()
    profiles = materialize(
        engagement(accounts, photos, activity)
        .join(review_counts.toDF("user_id", "review_count"), "user_id", "left")
        .fillna(0)
        .select("user_id", *FEATURE_COLUMNS)
    )
    coverage = col("likes_given") / max(photos.count(), 1)
    features = _standardize_features(
        profiles, [*(log1p(column) for column in FEATURE_COLUMNS), coverage]
    )
    # Many accounts have identical features, so train on distinct profiles weighted by count.
    weighted_profiles = materialize(profiles.groupBy(*FEATURE_COLUMNS).count())
    weighted_profiles, profiles = (
        df.withColumn("features", features) for df in (weighted_profiles, profiles)
    )
    assign_clusters = _fit_clusters(weighted_profiles, clusters)
    segment = _label_clusters(assign_clusters(weighted_profiles), coverage)
    return assign_clusters(profiles).select(
        "user_id", segment.alias("segment"), "cluster", *FEATURE_COLUMNS
    )


def _fit_clusters(
    weighted_profiles: DataFrame, clusters: int
) -> Callable[[DataFrame], DataFrame]:
    if weighted_profiles.count() < 2:
        return lambda df: df.withColumn("cluster", lit(0))
    kmeans = KMeans(
        k=clusters, seed=1, weightCol="count", predictionCol="cluster", tol=0.01
    )
    return kmeans.fit(weighted_profiles).transform


def _standardize_features(df: DataFrame, features: list[Column]) -> Column:
    stddevs = df.agg(*(stddev_pop(feature) for feature in features)).first()
    scaled = (
        feature / (stddev or 1)
        for feature, stddev in zip(features, stddevs, strict=True)
    )
    return array_to_vector(array(*scaled))


def _label_clusters(weighted_profiles: DataFrame, coverage: Column) -> Column:
    """Label the clusters. The least active human cluster is idle and the top half are engaged."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("count")) / F.sum("count")

    mean_actions = weighted_mean(sum(col(column) for column in FEATURE_COLUMNS)).alias(
        "actions"
    )
    summaries = (
        weighted_profiles.groupBy("cluster")
        .agg(mean_actions, weighted_mean(coverage).alias("coverage"))
        .collect()
    )
    summaries.sort(key=lambda summary: summary.actions)
    human_clusters = [
        summary.cluster
        for summary in summaries
        if summary.coverage < _AUTOMATED_COVERAGE
    ]
    cluster = col("cluster")
    return (
        when(~cluster.isin(human_clusters), "automated")
        .when(cluster.isin(human_clusters[:1]), "idle")
        .when(cluster.isin(human_clusters[(len(human_clusters) + 1) // 2 :]), "engaged")
        .otherwise("casual")
    )
