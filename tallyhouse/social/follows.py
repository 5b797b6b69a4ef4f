"""Incremental updates to the follows table and the unfollow log from event batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.checkpoints import ScratchSpace
from tallyhouse.social.terms import EVENT_ORDER, FOLLOW_KEYS, latest_event_is_follow
from tallyhouse.sources.schemas import ID, TIMESTAMP, build_schema
from tallyhouse.sources.stored import Batch, StoredTable

FOLLOWS_SCHEMA = build_schema(follower_id=ID, followee_id=ID, followed_at=TIMESTAMP)
UNFOLLOWS_SCHEMA = build_schema(
    event_id=ID, follower_id=ID, followee_id=ID, unfollowed_at=TIMESTAMP
)


def open_follows(spark: SparkSession, path: str) -> StoredTable:
    """Open or create the table of active follows and their start times."""
    return StoredTable.create(spark, path, FOLLOWS_SCHEMA, key=FOLLOW_KEYS)


def open_unfollows(spark: SparkSession, path: str) -> StoredTable:
    """Open or create the unfollow log, which has one row per deleted follow."""
    return StoredTable.create(spark, path, UNFOLLOWS_SCHEMA)


def merge_follows(
    follows: StoredTable,
    events: DataFrame,
    batch: Batch,
    unfollows: StoredTable | None = None,
) -> None:
    """Apply a batch of ``follow_events`` in order, and log each deletion in ``unfollows`` if given.

    A follow inserts a missing pair and an unfollow deletes an existing one; other events are
    no-ops. Batches must be applied in chronological order. The log is written before the upsert,
    so a run that fails in between can be retried without losing or duplicating log rows.
    """
    if follows.has_batch(batch):
        return
    changes = filter_state_changes(
        events, follows.read(matching=events.select(*FOLLOW_KEYS).distinct())
    )
    with ScratchSpace(follows.spark) as scratch:
        if unfollows is not None:
            changes = scratch.save(changes)
            unfollows.append(to_unfollow_log(changes), batch)
        follows.upsert(
            get_final_follow_states(changes), batch, delete_when=~col("is_live")
        )


def filter_state_changes(
    events: DataFrame, existing_follows: DataFrame | None = None
) -> DataFrame:
    """Return the events that change a pair's follow state.

    Each pair in ``existing_follows`` is treated as a follow event preceding the batch. An event is
    kept only if it differs from the pair's previous state, so duplicates are always dropped.
    """
    history = new_events = events.withColumn("is_new", lit(True))
    if existing_follows is not None:
        initial_state = existing_follows.select(
            *FOLLOW_KEYS, lit(True).alias("is_follow"), lit(False).alias("is_new")
        )
        history = new_events.unionByName(initial_state, allowMissingColumns=True)
    return (
        OrderedGroups.of(
            history, FOLLOW_KEYS, ["is_new", *EVENT_ORDER], probe=new_events
        )
        .distinct_if_hot()
        .with_previous("was_followed", col("is_follow"))
        .to_frame()
        .where(
            col("is_new") & (col("is_follow") != col("was_followed").eqNullSafe(True))
        )
        .select(*events.columns)
    )


def to_unfollow_log(changes: DataFrame) -> DataFrame:
    """Convert the unfollow events from ``filter_state_changes`` to unfollow log rows."""
    unfollowed_at = col("created_at").alias("unfollowed_at")
    return changes.where(~col("is_follow")).select(
        "event_id", *FOLLOW_KEYS, unfollowed_at
    )


def get_final_follow_states(changes: DataFrame) -> DataFrame:
    """Reduce the output of ``filter_state_changes`` to each pair's final state.

    ``followed_at`` is only meaningful when ``is_live`` is true.
    """
    return changes.groupBy(*FOLLOW_KEYS).agg(
        F.max("created_at").alias("followed_at"),
        latest_event_is_follow().alias("is_live"),
    )
