"""Entry points for the photo-sharing jobs, which read their inputs from a data directory.

Jobs that persist tables write them under ``output_dir``, which defaults to a new subdirectory of
the session's shared directory. An interrupted job can be rerun with the same ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.batches import batch_of, iter_unmerged_years
from tallyhouse.operators.inserts import insert_batch_once, insert_outcomes
from tallyhouse.plans.checkpoints import resolve_output_dir
from tallyhouse.social import (
    accounts,
    feeds,
    follows,
    hashtags,
    likes,
    loading,
    network,
    rules,
    segments,
)
from tallyhouse.social.terms import EVENT_ORDER, follow_events
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import (
    read_validated_table,
    read_validated_tables,
    read_table,
    read_tables,
)

_SITE_INPUT_TABLES = ("accounts", "photos", "activity")


def oldest_users(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the accounts that signed up first."""
    return accounts.oldest_users(read_table(spark, data_dir, "accounts"), k)


def signup_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups by day of the week, busiest first."""
    return accounts.signup_weekdays(read_table(spark, data_dir, "accounts"))


def users_without_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that never posted a photo."""
    return accounts.users_without_photos(
        **read_tables(spark, data_dir, "accounts", "photos")
    )


def posts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of photos per account."""
    return accounts.posts_per_user(**read_tables(spark, data_dir, "photos", "accounts"))


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention by sign-up cohort."""
    return accounts.signup_retention(
        **read_tables(spark, data_dir, *_SITE_INPUT_TABLES)
    )


def engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post, like and follow counts for each account."""
    return accounts.engagement(**read_tables(spark, data_dir, *_SITE_INPUT_TABLES))


def account_segments(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Segment accounts as automated, idle, casual or engaged."""
    return segments.account_segments(
        **read_tables(spark, data_dir, *_SITE_INPUT_TABLES), clusters=clusters
    )


def most_liked_photo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most liked photo and its owner."""
    return likes.most_liked_photos(**read_tables(spark, data_dir, *_SITE_INPUT_TABLES))


def liked_every_photo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that have liked every photo on the site."""
    return likes.liked_every_photo(**read_tables(spark, data_dir, *_SITE_INPUT_TABLES))


def similar_likers(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.6, min_likes: int = 5
) -> DataFrame:
    """Find users who like nearly the same photos, a sign of automation or collusion."""
    return likes.similar_likers(
        read_table(spark, data_dir, "activity"), min_similarity, min_likes
    )


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the most used hashtags."""
    return hashtags.top_hashtags(read_table(spark, data_dir, "photos"), k)


def tag_pairs(spark: SparkSession, data_dir: str, min_photos: int = 3) -> DataFrame:
    """Find co-occurring hashtag pairs and compute their lift."""
    return hashtags.tag_pairs(read_table(spark, data_dir, "photos"), min_photos)


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who liked a photo with each hashtag."""
    return hashtags.hashtag_reach(**read_tables(spark, data_dir, "photos", "activity"))


def follow_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Recommend the accounts most followed by each user's followees."""
    return network.follow_suggestions(read_table(spark, data_dir, "activity"), k)


def follow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the follow graph."""
    return network.follow_components(
        **read_tables(spark, data_dir, "accounts", "activity")
    )


def influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score each account's influence by PageRank over the follow graph."""
    tables = read_tables(spark, data_dir, "accounts", "activity")
    return network.influence_rank(**tables, iterations=iterations)


def home_feed(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Build each account's feed from its followees' latest photos, with like counts."""
    return feeds.home_feed(**read_tables(spark, data_dir, *_SITE_INPUT_TABLES), k=k)


def guard_adult(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str = "initial",
    strict: bool = False,
) -> DataFrame:
    """Insert a batch of sign-ups into the users table and report which were rejected as minors."""
    path = f"{resolve_output_dir(spark, output_dir)}/users"
    sign_ups = read_validated_table(spark, data_dir, "accounts")
    users = StoredTable.create(spark, path, SCHEMAS["accounts"])
    insert_batch_once(users, delivery, sign_ups, [rules.adults_only()], strict)
    return insert_outcomes(users).drop("first_name", "last_name", "created_at")


def guard_self_follow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str = "initial",
    strict: bool = False,
) -> DataFrame:
    """Insert a batch of follow requests and report which were rejected as self-follows."""
    path = f"{resolve_output_dir(spark, output_dir)}/follow_requests"
    table = StoredTable.create(spark, path, rules.FOLLOW_REQUESTS_SCHEMA)
    requests = rules.follow_requests(read_validated_table(spark, data_dir, "activity"))
    insert_batch_once(table, delivery, requests, [rules.no_self_follow()], strict)
    return insert_outcomes(table)


def capture_unfollows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str = "initial",
) -> DataFrame:
    """Apply a batch of follow and unfollow events, and return the log of deleted follows."""
    base_dir = resolve_output_dir(spark, output_dir)
    table = follows.open_follows(spark, f"{base_dir}/follows")
    unfollow_log = follows.open_unfollows(spark, f"{base_dir}/unfollows")
    events = follow_events(read_validated_table(spark, data_dir, "activity"))
    follows.merge_follows(
        table, events, batch_of(delivery, events), unfollows=unfollow_log
    )
    return unfollow_log.read()


def follows_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently merge follow and unfollow events into the follows table in yearly batches."""
    table = follows.open_follows(
        spark, f"{resolve_output_dir(spark, output_dir)}/follows"
    )
    events = follow_events(read_validated_table(spark, data_dir, "activity"))
    for batch, yearly_events in iter_unmerged_years(events, table, *EVENT_ORDER):
        follows.merge_follows(table, yearly_events, batch)
    return table.read()


def site_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the site's seven tables, enforcing rules and foreign keys, and return control totals."""
    tables = read_validated_tables(spark, data_dir, *_SITE_INPUT_TABLES)
    site_tables = loading.load_site(
        **tables, output_dir=resolve_output_dir(spark, output_dir)
    )
    return loading.control_totals(site_tables)


def purge_minors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete minors with their photos and activity, and return the audit log of deleted rows."""
    tables = read_validated_tables(spark, data_dir, *_SITE_INPUT_TABLES)
    return rules.purge_minors(
        **tables, output_dir=resolve_output_dir(spark, output_dir)
    ).read()
