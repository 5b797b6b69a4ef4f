"""Analytics on the current follow graph: connected components, PageRank and follow suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.graph import (
    connected_components,
    page_rank,
    second_degree_top_k,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.social.terms import FOLLOW_KEYS, follow_events, live_follows


def follow_suggestions(activity: DataFrame, k: int = 5) -> DataFrame:
    """Suggest up to ``k`` new follows per user, ranked by how many followees follow each one."""
    return second_degree_top_k(live_follows(activity).toDF("src", "dst"), k).select(
        col("src").alias("user_id"),
        "place",
        col("dst").alias("suggested_id"),
        col("paths").alias("shared_count"),
    )


def follow_components(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each account's connected component, labeled by its lowest id, and its size."""
    components = connected_components(
        accounts, _edges_between_accounts(accounts, activity)
    )
    return components.toDF("user_id", "component_id", "component_size")


def influence_rank(
    accounts: DataFrame, activity: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return each account's PageRank, which grows with its followers' number and influence."""
    scores = page_rank(
        accounts, _edges_between_accounts(accounts, activity), iterations
    )
    return scores.withColumnRenamed("id", "user_id")


def _edges_between_accounts(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    follows = live_follows(activity)
    events = follow_events(activity)
    for join_key in FOLLOW_KEYS:
        account_ids = accounts.select(col("id").alias(join_key))
        follows = skew_join(
            follows,
            account_ids,
            [join_key],
            "left_semi",
            spread_by=FOLLOW_KEYS,
            probe=events,
        )
    return follows.select(*FOLLOW_KEYS).toDF("src", "dst")
