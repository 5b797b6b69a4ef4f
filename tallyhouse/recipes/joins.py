"""Joins and subqueries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.claims.terms import (
    BUCKETS,
    REPORTING_LINE,
    assignments,
    with_reserve_bucket,
    codes,
    get_code_lookup,
    select_examiners,
    publishes,
    with_claim,
)
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.groups import relational_division
from tallyhouse.operators.hierarchy import with_ancestors
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.sizing import broadcast_if_small
from tallyhouse.sources.tables import read_table


def photos_with_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """``INNER JOIN``: add the owner's username to each photo that has a matching account."""
    photos = read_table(spark, data_dir, "photos").select("id", "user_id")
    owners = read_table(spark, data_dir, "accounts").selectExpr(
        "id AS user_id", "username"
    )
    joined_df = skew_join(photos, owners, ["user_id"], spread_by=["id"])
    return joined_df.select("id", "user_id", "username")


def claims_with_examiner_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``LEFT JOIN``: add the examiner's title to each claim, or null if no longer on staff."""
    titles = select_examiners(read_table(spark, data_dir, "staff"), "title")
    claims = read_table(spark, data_dir, "claim").join(titles, "examiner_code", "left")
    return claims.select("claim_id", "examiner_code", "title")


def claimant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chained inner and left joins: enrich claimants with their claim, office, type and status."""
    claimant, claim, staff, claim_codes = (
        read_table(spark, data_dir, name)
        for name in ("claimant", "claim", "staff", "claim_codes")
    )
    return (
        with_claim(claimant, claim, "claim_number", "examiner_code")
        .join(select_examiners(staff, "office_id"), "examiner_code")
        .join(get_code_lookup(claim_codes, "office"), "office_id")
        .join(get_code_lookup(claim_codes, "claimant_type"), "claimant_type_id", "left")
        .join(get_code_lookup(claim_codes, "claim_status"), "claim_status_id", "left")
        .select(
            "claimant_id",
            "claim_number",
            "office_desc",
            "claimant_type_desc",
            "claim_status_desc",
        )
    )


def claim_escalation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchical self-joins: return the supervisor and manager that each claim escalates to."""
    staff = read_table(spark, data_dir, "staff").selectExpr(
        "user_name AS code", "supervisor"
    )
    hierarchy = broadcast_if_small(
        with_ancestors(staff, "code", "supervisor", REPORTING_LINE), staff
    )
    claims = read_table(spark, data_dir, "claim").join(hierarchy, "examiner_code")
    return claims.select("claim_id", "examiner_code", "supervisor_code", "manager_code")


def assignments_of_stored_examiners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join on a composite key and a constant: count logged assignments to each claim's examiner."""
    assignment_stats = (
        assignments(read_table(spark, data_dir, "claim_log"))
        .groupBy("claim_id", col("examiner").alias("examiner_code"))
        .agg(count("*").alias("entries"), F.max("assigned_date").alias("last_assigned"))
    )
    matched_df = read_table(spark, data_dir, "claim").join(
        assignment_stats, ["claim_id", "examiner_code"]
    )
    return matched_df.select(
        "claim_id", "claim_number", "examiner_code", "entries", "last_assigned"
    )


def published_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """``IN (SELECT ...)``: return one row per claim with at least one published worksheet."""
    join_keys = ["claim_number"]
    published_df = (
        publishes(read_table(spark, data_dir, "reserving_tool"))
        .select(*join_keys)
        .distinct()
    )
    claim = read_table(spark, data_dir, "claim").select(*join_keys, "claim_id")
    return skew_join(
        claim, published_df, join_keys, "left_semi", spread_by=["claim_id"]
    )


def claims_without_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """``LEFT JOIN ... IS NULL``: return claims with no claimants, using an anti join."""
    referenced_claim_ids = (
        read_table(spark, data_dir, "claimant").select("claim_id").distinct()
    )
    claim = read_table(spark, data_dir, "claim").select("claim_id", "claim_number")
    return claim.join(referenced_claim_ids, "claim_id", "left_anti")


def workload_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalar subquery: compute each user's share of all reserve changes."""
    reserve = read_table(spark, data_dir, "reserve")
    total_changes = reserve.agg(count("*")).scalar()
    change_counts = reserve.groupBy("entered_by").agg(count("*").alias("changes"))
    return change_counts.withColumn("share", safe_divide(col("changes"), total_changes))


def claimants_in_every_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relational division: return claimants with changes in every bucket in the code table."""
    claim_codes = read_table(spark, data_dir, "claim_codes")
    bucket_types = codes(claim_codes, "reserve_type").where(
        col("reserve_type_id").isin(*BUCKETS)
    )
    buckets = bucket_types.select(col("reserve_type_id").cast("int").alias("bucket"))
    reserve = read_table(spark, data_dir, "reserve").where(
        col("claimant_id").isNotNull()
    )
    matched_df = relational_division(
        with_reserve_bucket(reserve, claim_codes), "claimant_id", "bucket", buckets
    )
    return matched_df.withColumnRenamed("item_count", "bucket_count")
