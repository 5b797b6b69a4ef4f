"""The site's business rules, enforced on incoming rows and retroactively on stored data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.batches import batch_of
from tallyhouse.operators.changes import delete_where
from tallyhouse.operators.integrity import Rule
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import ScratchSpace
from tallyhouse.sources.schemas import ID, TEXT, build_schema
from tallyhouse.sources.stored import StoredTable, store

# The minimum age, and the error messages for rejected sign-ups and follows.
ADULT_AGE = 18
MINOR_MESSAGE = "Must be an adult"
SELF_FOLLOW_MESSAGE = "You can't follow yourself"

FOLLOW_REQUESTS_SCHEMA = build_schema(event_id=ID, follower_id=ID, followee_id=ID)
PURGE_AUDIT_SCHEMA = build_schema(table_name=TEXT, row_id=ID)


def adults_only() -> Rule:
    """Return a rule that rejects sign-ups under ``ADULT_AGE``. A null age passes."""
    return Rule(col("age") < ADULT_AGE, MINOR_MESSAGE)


def no_self_follow() -> Rule:
    """Return a rule that rejects self-follows."""
    return Rule(col("follower_id") == col("followee_id"), SELF_FOLLOW_MESSAGE)


def follow_rows(activity: DataFrame) -> DataFrame:
    """Return unvalidated follow events, including duplicates, as ``FOLLOW_REQUESTS_SCHEMA``."""
    follows = activity.where(col("kind") == "follow").withColumnRenamed(
        "user_id", "follower_id"
    )
    return follows.select(*FOLLOW_REQUESTS_SCHEMA.names)


def follow_requests(activity: DataFrame) -> DataFrame:
    """Return the deduplicated ``follow_rows``."""
    return follow_rows(activity).distinct()


def purge_minors(
    accounts: DataFrame, photos: DataFrame, activity: DataFrame, output_dir: str
) -> StoredTable:
    """Write the three tables, excluding minors, their photos and activity that references either.

    Returns the audit table, with one row per deleted record. It is written first and the other
    tables are derived from it, so a rerun resumes the same purge. A rerun with different input
    raises ``BatchConflictError``.
    """
    spark = accounts.sparkSession
    batch = batch_of("purge", accounts, photos, activity)
    is_minor = adults_only().broken
    audit = StoredTable.create(spark, f"{output_dir}/purge_audit", PURGE_AUDIT_SCHEMA)
    if not audit.has_batch(batch):
        with ScratchSpace(spark) as scratch:
            minor_ids = accounts.where(is_minor).select("id")
            photo_ids = scratch.save(
                _find_referencing_ids(minor_ids, photos, "user_id", "id")
            )
            ids_by_foreign_key = {
                "user_id": minor_ids,
                "followee_id": minor_ids,
                "photo_id": photo_ids,
            }
            event_id_dfs = (
                _find_referencing_ids(ids, activity, key, "event_id")
                for key, ids in ids_by_foreign_key.items()
            )
            ids_to_delete = {
                "accounts": minor_ids,
                "photos": photo_ids,
                "activity": reduce(DataFrame.union, event_id_dfs).distinct(),
            }
            audit_dfs = (
                ids.select(lit(name), "*") for name, ids in ids_to_delete.items()
            )
            audit.append(
                reduce(DataFrame.union, audit_dfs).toDF(*PURGE_AUDIT_SCHEMA.names),
                batch,
            )

    def exclude_purged_rows(table_name: str, df: DataFrame, key: str) -> DataFrame:
        deleted_ids = (
            audit.read()
            .where(col("table_name") == table_name)
            .select(col("row_id").alias(key))
        )
        return df.join(deleted_ids, key, "left_anti")

    store(delete_where(accounts, is_minor), f"{output_dir}/accounts", batch)
    store(exclude_purged_rows("photos", photos, "id"), f"{output_dir}/photos", batch)
    store(
        exclude_purged_rows("activity", activity, "event_id"),
        f"{output_dir}/activity",
        batch,
    )
    return audit


def _find_referencing_ids(
    parent_ids: DataFrame, df: DataFrame, foreign_key: str, id_column: str
) -> DataFrame:
    """Return ``id_column`` for the rows whose foreign key is in ``parent_ids``."""
    references_df = df.select(id_column, foreign_key).where(
        col(foreign_key).isNotNull()
    )
    matched_df = skew_join(
        references_df,
        parent_ids.toDF(foreign_key),
        [foreign_key],
        "left_semi",
        spread_by=[id_column],
    )
    return matched_df.select(id_column)
