"""Streaming photo-sharing tables built from sign-ups, photos and activity.

Follower and like counts are updated with per-batch deltas and never recomputed, so the cost of a
popular account or photo depends only on its new rows. Like state is kept in Spark's state store and
follow history in a ``Journal``. In both cases, a batch looks up only its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    desc,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import week_start
from tallyhouse.operators.groups import top_k_per_group
from tallyhouse.operators.inserts import insert
from tallyhouse.operators.integrity import validate_rows
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.checkpoints import ScratchSpace
from tallyhouse.plans.pruning import pruned_to
from tallyhouse.social.follows import UNFOLLOWS_SCHEMA
from tallyhouse.social.hashtags import explode_tags
from tallyhouse.social.rules import adults_only, follow_rows, no_self_follow
from tallyhouse.social.terms import (
    EVENT_ORDER,
    FOLLOW_KEYS,
    latest_event_is_follow,
    follow_events,
    like_rows,
)
from tallyhouse.sources.schemas import (
    COUNT,
    DATE,
    ID,
    INTEGER,
    TIMESTAMP,
    TEXT,
    build_schema,
)
from tallyhouse.sources.stored import Batch, StoredTable
from tallyhouse.streaming.feed import StreamingTableWriter
from tallyhouse.streaming.journal import Journal

FOLLOWER_COUNTS = build_schema(followee_id=ID, followers=COUNT)
SELF_FOLLOWS = build_schema(
    event_id=ID, follower_id=ID, followee_id=ID, sql_state=TEXT, message=TEXT
)
LIKE_COUNTS = build_schema(photo_id=ID, total_likes=COUNT, first_day_likes=COUNT)
FIRST_LIKES = build_schema(photo_id=ID, user_id=ID, liked_at=TIMESTAMP)
POSTINGS = build_schema(photo_id=ID, posted_at=TIMESTAMP)
WEEKLY_HASHTAGS = build_schema(
    week_start=DATE, place=INTEGER, tag_name=TEXT, total=COUNT
)


def signup_guard(accounts: DataFrame, path: str) -> StreamingTableWriter:
    """Load sign-ups into the user table, quarantining minors without failing the stream.

    Quarantined rows are available from the table's ``read_rejected()``.
    """
    users = StoredTable.create(accounts.sparkSession, path, accounts.schema)

    def process_batch(sign_ups: DataFrame, batch: Batch) -> None:
        insert(users, sign_ups, [adults_only()], batch=batch)

    return StreamingTableWriter(accounts, users, process_batch, writes_through=True)


def follower_counts(activity: DataFrame, path: str) -> StreamingTableWriter:
    """Maintain nonzero follower counts, quarantining self-follows in ``<path>/self_follows``.

    Deltas compare each follower/followee pair's latest event before and after the batch, so an
    older follow that arrives after an unfollow cannot restore the relationship.
    """
    spark = activity.sparkSession
    counts = StoredTable.create(spark, path, FOLLOWER_COUNTS, key=["followee_id"])
    quarantine = StoredTable.create(
        spark, f"{path}/self_follows", SELF_FOLLOWS, key=["event_id"]
    )
    journal = _create_follow_journal(activity, path)
    is_rejected = col("sql_state").isNotNull()
    was_followed = latest_event_is_follow(among=~col("is_new")).eqNullSafe(True)
    delta = (latest_event_is_follow().cast("long") - was_followed.cast("long")).alias(
        "followers"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        quarantine.upsert(
            batch_df.where(is_rejected).select(*SELF_FOLLOWS.names).distinct(), batch
        )
        deltas = (
            journal.record(batch_df)
            .groupBy(*FOLLOW_KEYS)
            .agg(delta)
            .where(col("followers") != 0)
        )
        _apply_count_deltas(counts, ["followee_id"], deltas.drop("follower_id"), batch)

    rejected = validate_rows(follow_rows(activity), [no_self_follow()]).where(
        is_rejected
    )
    return StreamingTableWriter(
        journal.changes().unionByName(rejected, allowMissingColumns=True),
        counts,
        process_batch,
    )


def capture_unfollows(activity: DataFrame, path: str) -> StreamingTableWriter:
    """Log unfollows directly preceded by a follow, correcting the log as late events arrive.

    A late event may fall anywhere in a pair's history, so all events are retained. Each batch reads
    only the history surrounding its own events.
    """
    unfollow_log = StoredTable.create(
        activity.sparkSession, path, UNFOLLOWS_SCHEMA, key=["event_id"]
    )
    journal = _create_follow_journal(activity, path)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        unfollow_log.upsert(
            _get_unfollow_changes(journal.record(batch_df)),
            batch,
            delete_when=~col("is_logged"),
        )

    return StreamingTableWriter(journal.changes(), unfollow_log, process_batch)


def _create_follow_journal(activity: DataFrame, path: str) -> Journal:
    return Journal(
        follow_events(activity), FOLLOW_KEYS, "created_at", f"{path}/journal"
    )


def _get_unfollow_changes(events: DataFrame) -> DataFrame:
    """Return the unfollows to upsert into or delete from the log, as indicated by ``is_logged``.

    An unfollow can only be affected if it is new or directly preceded by a new event. Duplicates of
    an event are adjacent in sort order, and only the first is considered.
    """
    previous = col("before")
    is_affected = when(col("is_new"), previous["is_follow"]).otherwise(
        previous["is_new"]
    )
    return (
        OrderedGroups.of(events, FOLLOW_KEYS, [*EVENT_ORDER, "is_new"])
        .distinct_if_hot()
        .with_previous("before", struct("event_id", "is_follow", "is_new"))
        .to_frame()
        .where(
            ~col("is_follow") & is_affected & (previous["event_id"] != col("event_id"))
        )
        .select("event_id", *FOLLOW_KEYS, "created_at", "before.is_follow")
        .toDF(*UNFOLLOWS_SCHEMA.names, "is_logged")
    )


def photo_likes(
    photos: DataFrame, activity: DataFrame, path: str
) -> StreamingTableWriter:
    """Maintain each photo's total and first-24-hour like counts, regardless of arrival order.

    A stream-stream join would put all of a photo's likes in one state partition. Instead, one table
    stores posting times and another buffers only the likes whose photo has not arrived. A third
    stores the few likes whose timestamp was corrected by a late row. Counts are written first, so a
    replayed batch that still has to update them sees those tables unchanged.
    """
    spark = activity.sparkSession
    like_key = ["photo_id", "user_id"]
    counts = StoredTable.create(spark, path, LIKE_COUNTS, key=["photo_id"])
    pending_likes = StoredTable.create(
        spark, f"{path}/waiting_likes", FIRST_LIKES, key=like_key
    )
    corrected_likes = StoredTable.create(
        spark, f"{path}/corrected_likes", FIRST_LIKES, key=like_key
    )
    postings = StoredTable.create(spark, f"{path}/photos", POSTINGS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_photos = batch_df.where(isnull("sign")).select(*POSTINGS.names)
        new_likes = batch_df.dropna(subset="sign").select(*FIRST_LIKES.names, "sign")
        corrections = batch_df.dropna(subset="initially_at")
        resolved_likes = pending_likes.read(matching=new_photos.select("photo_id"))
        known_photos = pruned_to(postings.read(), batch_df.select("photo_id")).union(
            new_photos
        )
        with ScratchSpace(spark) as scratch:
            resolved_likes = scratch.save(resolved_likes.withColumn("sign", lit(1)))
            changes = new_likes.union(
                _get_like_retractions(corrections, corrected_likes, like_key)
            ).union(resolved_likes)
            lookup = known_photos.withColumn("is_known", lit(True))
            enriched = scratch.save(
                skew_join(changes, lookup, ["photo_id"], "left", spread_by=like_key)
            )
            _apply_count_deltas(
                counts,
                ["photo_id"],
                _get_like_deltas(enriched.where("is_known")),
                batch,
            )

            unmatched_likes = enriched.where(isnull("is_known") & (col("sign") > 0))
            pending_changes = unmatched_likes.select(*resolved_likes.columns).union(
                resolved_likes.withColumn("sign", lit(-1))
            )
            pending_likes.upsert(pending_changes, batch, delete_when=col("sign") < 0)
            postings.append(new_photos, batch)
            corrected_likes.upsert(corrections.select(*FIRST_LIKES.names), batch)

    posted_photos = photos.select("id", "created_at").toDF(*POSTINGS.names)
    first_likes = _get_first_likes(activity, like_key).withColumn("sign", lit(1))
    return StreamingTableWriter(
        posted_photos.unionByName(first_likes, allowMissingColumns=True),
        counts,
        process_batch,
    )


def _get_first_likes(activity: DataFrame, like_key: Sequence[str]) -> DataFrame:
    """Emit the earliest like time per user and photo whenever a batch introduces or corrects it.

    Corrections include ``initially_at``, the time emitted by the like's first batch. Batches are
    ordered by their timestamps, which Spark logs and reuses on replay.
    """
    earliest = col("earliest")
    initial = col("initial")
    batch_time = col("batch")
    return (
        like_rows(activity)
        .withColumn("batch", current_timestamp())
        .groupBy(*like_key)
        .agg(
            F.min(struct("created_at", "batch")).alias("earliest"),
            F.min(struct("batch", "created_at")).alias("initial"),
            F.max("batch").alias("batch"),
        )
        .where(earliest["batch"] == batch_time)
        .select(
            *like_key,
            earliest["created_at"].alias("liked_at"),
            when(initial["batch"] != batch_time, initial["created_at"]).alias(
                "initially_at"
            ),
        )
    )


def _get_like_retractions(
    corrections: DataFrame, corrected_likes: StoredTable, like_key: Sequence[str]
) -> DataFrame:
    """Return a retraction (``sign`` -1) for the last counted version of each corrected like."""
    initial = corrections.select(*like_key, "initially_at")
    previous = initial.join(
        corrected_likes.read(matching=initial.select(*like_key)), list(like_key), "left"
    )
    liked_at = coalesce("liked_at", "initially_at").alias("liked_at")
    return previous.select(*like_key, liked_at, lit(-1).alias("sign"))


def _get_like_deltas(likes: DataFrame) -> DataFrame:
    photo_age = col("liked_at") - col("posted_at")
    is_first_day = (photo_age >= timedelta(0)) & (photo_age < timedelta(hours=24))
    return likes.select(
        "photo_id",
        col("sign").alias("total_likes"),
        when(is_first_day, col("sign")).otherwise(0).alias("first_day_likes"),
    )


def _apply_count_deltas(
    counts: StoredTable, key: Sequence[str], deltas: DataFrame, batch: Batch
) -> None:
    """Add signed deltas to the stored counts, deleting keys whose counts reach 0."""
    count_columns = [name for name in deltas.columns if name not in key]
    existing = counts.read(matching=deltas.select(*key).distinct())
    sums = (F.sum(name).alias(name) for name in count_columns)
    totals = existing.unionByName(deltas).groupBy(*key).agg(*sums)
    counts.upsert(
        totals, batch, delete_when=sum(col(name) for name in count_columns) == 0
    )


def weekly_hashtags(photos: DataFrame, path: str, k: int = 5) -> StreamingTableWriter:
    """Maintain each week's top ``k`` tags by usage, breaking ties by ascending tag name.

    Totals only increase, so only the previous top ``k`` and the tags updated in the batch need to
    be ranked.
    """
    key = ["week_start", "place"]
    table = StoredTable.create(photos.sparkSession, path, WEEKLY_HASHTAGS, key=key)
    totals = (
        photos.where(col("created_at").isNotNull())
        .select(week_start("created_at").alias("week_start"), explode_tags())
        .groupBy("week_start", "tag_name")
        .agg(count("*").alias("total"))
    )

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        previous_top_k = table.read(
            matching=updates.select("week_start").distinct()
        ).drop("place")
        candidates = previous_top_k.unionByName(updates).groupBy(
            "week_start", "tag_name"
        )
        current_totals = candidates.agg(F.max("total").alias("total"))
        ranked = top_k_per_group(
            current_totals, ["week_start"], [desc("total"), "tag_name"], k
        )
        table.upsert(ranked, batch)

    return StreamingTableWriter(totals, table, process_batch)
