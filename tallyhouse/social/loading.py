"""Load the site's seven related tables from the raw feeds, enforcing rules and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
)

from tallyhouse.operators.batches import batch_of
from tallyhouse.operators.integrity import SQLSTATE_KEY_VIOLATION, Rule, validate_rows
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import ScratchSpace
from tallyhouse.social import follows
from tallyhouse.social.hashtags import explode_tags
from tallyhouse.social.rules import adults_only, no_self_follow
from tallyhouse.social.terms import FOLLOW_KEYS, follow_attempts
from tallyhouse.sources.schemas import ID, TIMESTAMP, SCHEMAS, TEXT, build_schema
from tallyhouse.sources.stored import StoredTable

# Listed in dependency order: parent tables come before the tables that reference them.
SITE_SCHEMAS = {
    "users": SCHEMAS["accounts"],
    "photos": SCHEMAS["photos"],
    "tags": build_schema(id=ID, tag_name=TEXT),
    "photo_tags": build_schema(photo_id=ID, tag_id=ID),
    "likes": build_schema(user_id=ID, photo_id=ID, liked_at=TIMESTAMP),
    "follows": follows.FOLLOWS_SCHEMA,
    "unfollows": follows.UNFOLLOWS_SCHEMA,
}


def load_site(
    accounts: DataFrame, photos: DataFrame, activity: DataFrame, output_dir: str
) -> dict[str, StoredTable]:
    """Load the tables in ``SITE_SCHEMAS`` under ``output_dir`` and return them by name.

    Minors, self-follows and rows with a null or orphaned foreign key are rejected, and available
    with the reason from their table's ``read_rejected()``. Each table is validated against its
    stored parents and committed atomically, which preserves referential integrity. A rerun loads
    only unfinished tables. With different input it raises ``BatchConflictError`` before any write.
    """
    spark = accounts.sparkSession
    batch = batch_of("load", accounts, photos, activity)
    tables = {
        name: StoredTable.create(spark, f"{output_dir}/{name}", schema, deferred=True)
        for name, schema in SITE_SCHEMAS.items()
    }
    pending = {name for name, table in tables.items() if not table.has_batch(batch)}
    is_rejected = col("sql_state").isNotNull()

    if "users" in pending:
        tables["users"].append(
            validate_rows(accounts, [adults_only()]), batch, is_rejected
        )
    users = tables["users"].read()
    if "photos" in pending:
        tables["photos"].append(
            _validate_with_foreign_keys(photos, {"user_id": users}, ["id"]),
            batch,
            is_rejected,
        )
    valid_photos = tables["photos"].read()
    if "tags" in pending:
        tag_names = valid_photos.select(explode_tags()).distinct()
        tables["tags"].append(
            tag_names.withColumn("id", monotonically_increasing_id()), batch
        )
    if "photo_tags" in pending:
        tables["photo_tags"].append(
            _build_photo_tags(valid_photos, tables["tags"].read()), batch
        )
    if "likes" in pending:
        tables["likes"].append(
            _build_likes(activity, users, valid_photos), batch, is_rejected
        )
    if pending & {"follows", "unfollows"}:
        with ScratchSpace(spark) as scratch:
            attempts = scratch.save(_build_follow_attempts(activity, users))
            valid_attempts = attempts.where(~is_rejected).drop("sql_state", "message")
            changes = scratch.save(follows.filter_state_changes(valid_attempts))
            active_follows = (
                follows.get_final_follow_states(changes)
                .where("is_live")
                .drop("is_live")
            )
            for name, valid_df in {
                "follows": active_follows,
                "unfollows": follows.to_unfollow_log(changes),
            }.items():
                rejected_df = attempts.where(
                    is_rejected & (col("is_follow") == (name == "follows"))
                )
                combined_df = valid_df.unionByName(
                    rejected_df.drop("is_follow"), allowMissingColumns=True
                )
                tables[name].append(combined_df, batch, is_rejected)
    return tables


def control_totals(tables: Mapping[str, StoredTable]) -> DataFrame:
    """Return the accepted and rejected row counts for each table."""

    def count_rows(name: str, table: StoredTable) -> DataFrame:
        valid_df = table.read().select(lit(True).alias("is_kept"))
        return valid_df.union(table.read_rejected().select(lit(False))).agg(
            lit(name).alias("table_name"),
            count_if("is_kept").alias("row_count"),
            count_if(~col("is_kept")).alias("rejected_count"),
        )

    return reduce(
        DataFrame.union, (count_rows(name, table) for name, table in tables.items())
    )


def _build_photo_tags(photos: DataFrame, tags: DataFrame) -> DataFrame:
    photo_tags = photos.select(col("id").alias("photo_id"), explode_tags())
    tag_lookup = tags.withColumnRenamed("id", "tag_id")
    return skew_join(photo_tags, tag_lookup, ["tag_name"], spread_by=["photo_id"]).drop(
        "tag_name"
    )


def _build_likes(activity: DataFrame, users: DataFrame, photos: DataFrame) -> DataFrame:
    """Return the earliest like per user and photo, with validation results."""
    raw_likes = activity.where(col("kind") == "like")
    parents = {"user_id": users, "photo_id": photos}
    likes = raw_likes.groupBy(*parents).agg(F.min("created_at").alias("liked_at"))
    return _validate_with_foreign_keys(likes, parents, list(parents), probe=raw_likes)


def _build_follow_attempts(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Return deduplicated follow and unfollow events, with validation results."""
    raw_attempts = follow_attempts(activity)
    parents = dict.fromkeys(FOLLOW_KEYS, users)
    return _validate_with_foreign_keys(
        raw_attempts.distinct(),
        parents,
        ["event_id"],
        [no_self_follow()],
        probe=raw_attempts,
    )


def _validate_with_foreign_keys(
    df: DataFrame,
    parents: Mapping[str, DataFrame],
    row_key: Sequence[str],
    rules: Sequence[Rule] = (),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Apply ``rules``, then check each foreign key in ``parents`` against its parent's ``id``."""
    joined_df = df
    rules = list(rules)
    probe = df if probe is None else probe
    for foreign_key, parent_df in parents.items():
        parent_keys = parent_df.select(
            col("id").alias(foreign_key), lit(True).alias(f"_has_{foreign_key}")
        )
        joined_df = skew_join(
            joined_df,
            parent_keys,
            [foreign_key],
            "left",
            spread_by=row_key,
            probe=probe,
        )
        rules.append(
            Rule(
                isnull(f"_has_{foreign_key}"),
                f"{foreign_key} has no parent",
                SQLSTATE_KEY_VIOLATION,
            )
        )
    return validate_rows(joined_df, rules).select(*df.columns, "sql_state", "message")
