"""Reserve aggregations by claimant, bucket, type and development year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, year

from tallyhouse.claims.terms import (
    BUCKETS,
    with_reserve_bucket,
    claimant_totals,
    codes,
    money_sum,
    with_claim,
)
from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.operators.hierarchy import ancestry
from tallyhouse.operators.inserts import insert
from tallyhouse.operators.integrity import SQLSTATE_CARDINALITY_VIOLATION, Rule
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.pivot import pivot_sum
from tallyhouse.plans.checkpoints import materialize
from tallyhouse.sources.schemas import COUNT, ID, MONEY_TOTAL, TEXT, build_schema
from tallyhouse.sources.stored import StoredTable

STATEMENT_TOTALS_SCHEMA = build_schema(
    claim_number=TEXT,
    claimant_id=ID,
    claimant_count=COUNT,
    total_reserve_amount=MONEY_TOTAL,
)


def pivot_by_bucket(reserve: DataFrame, claim_codes: DataFrame) -> DataFrame:
    """Pivot changes that have a bucket to one row per claimant id and one total per bucket."""
    changes = with_reserve_bucket(reserve, claim_codes)
    return pivot_sum(changes, "bucket", BUCKETS, "reserve_amount", keys=["claimant_id"])


def compute_reserve_share(
    reserve: DataFrame,
    claimant: DataFrame,
    claim: DataFrame,
    claim_number: str | None = None,
) -> DataFrame:
    """Return each change with its claimant's total and its share of it (null if the total is 0)."""
    totals = _get_totals_with_claim_number(reserve, claimant, claim, claim_number)
    return skew_join(reserve, totals, ["claimant_id"], spread_by=["reserve_id"]).select(
        "reserve_id",
        "claimant_id",
        "claim_number",
        "reserve_amount",
        col("total_amount").alias("total_reserve_amount"),
        safe_divide(col("reserve_amount"), col("total_amount")).alias(
            "reserve_proportion"
        ),
    )


def store_statement_totals(
    reserve: DataFrame,
    claimant: DataFrame,
    claim: DataFrame,
    path: str,
    claim_number: str | None = None,
    strict: bool = False,
) -> StoredTable:
    """Store one reserve total per claim number.

    Totals are computed per claimant, so a claim number is ambiguous if several of its claimants
    have reserves. It is rejected with an error message, or fails the job if ``strict`` is set.
    """
    totals = (
        _get_totals_with_claim_number(reserve, claimant, claim, claim_number)
        .where(col("claim_number").isNotNull())
        .groupBy("claim_number")
        .agg(F.min("claimant_id"), count("*"), money_sum("total_amount"))
    )
    cardinality_rule = Rule(
        col("claimant_count") > 1,
        "Several claimants hold reserves",
        SQLSTATE_CARDINALITY_VIOLATION,
    )
    table = StoredTable.create(reserve.sparkSession, path, STATEMENT_TOTALS_SCHEMA)
    insert(table, totals, [cardinality_rule], strict=strict, overwrite=True)
    return table


def build_reserve_statement(reserve: DataFrame, totals: StoredTable) -> DataFrame:
    """Join each change to its claim number's total, excluding ambiguous claim numbers."""
    changes = skew_join(
        reserve, totals.read(), ["claimant_id"], spread_by=["reserve_id"]
    )
    return changes.select(
        "reserve_id", "claim_number", "reserve_amount", "total_reserve_amount"
    )


def _get_totals_with_claim_number(
    reserve: DataFrame, claimant: DataFrame, claim: DataFrame, claim_number: str | None
) -> DataFrame:
    claim_numbers = with_claim(claimant, claim, "claim_number").select(
        "claimant_id", "claim_number"
    )
    if claim_number is not None:
        # Materialize so the size is known and a small lookup can filter changes without a shuffle.
        claim_numbers = materialize(
            claim_numbers.where(col("claim_number") == claim_number)
        )
        join_keys = ["claimant_id"]
        reserve = skew_join(
            reserve, claim_numbers, join_keys, "left_semi", spread_by=["reserve_id"]
        )
    return claimant_totals(reserve).join(claim_numbers, "claimant_id")


def build_development_triangle(
    reserve: DataFrame, claimant: DataFrame, claim: DataFrame, claim_codes: DataFrame
) -> DataFrame:
    """Compute incremental and cumulative reserves by bucket, opening year and development year."""
    yearly_totals = (
        with_reserve_bucket(reserve.where(col("entered_on").isNotNull()), claim_codes)
        .groupBy("claimant_id", "bucket", year("entered_on").alias("entered_year"))
        .agg(F.sum("reserve_amount").alias("amount"))
    )
    opening_years = claim.select(
        "claim_id", year("opened_on").alias("opened_year")
    ).dropna()
    development_year = (col("entered_year") - col("opened_year")).alias(
        "development_year"
    )
    cumulative_window = Window.partitionBy("bucket", "opened_year").orderBy(
        "development_year"
    )
    return (
        yearly_totals.join(
            with_claim(claimant, opening_years, "opened_year"), "claimant_id"
        )
        .groupBy("bucket", "opened_year", development_year)
        .agg(zero_if_null(money_sum("amount")).alias("change_amount"))
        .withColumn(
            "cumulative_amount",
            F.sum("change_amount").over(cumulative_window).cast(MONEY_TOTAL),
        )
    )


def build_reserve_type_rollup(claim_codes: DataFrame, reserve: DataFrame) -> DataFrame:
    """Return each reserve type's root, depth, own reserve total and subtree total.

    A root is a type whose parent is null or does not exist. Root and depth are null for a type
    whose ancestor chain contains a cycle.
    """
    types = codes(claim_codes, "reserve_type").select("reserve_type_id", "parent_id")
    valid_parent_ids = types.select(col("reserve_type_id").alias("parent_id"))
    roots = types.join(valid_parent_ids, "parent_id", "left_anti").select(
        col("reserve_type_id").alias("ancestor"), lit(True).alias("is_root")
    )
    paths = ancestry(types, "reserve_type_id", "parent_id")
    root_and_depth = (
        paths.join(roots, "ancestor", "left")
        .groupBy(col("node").alias("reserve_type_id"))
        .agg(
            F.max(when(col("is_root"), col("ancestor"))).alias("root_id"),
            F.max(when(col("is_root"), col("steps"))).alias("depth"),
        )
    )
    type_totals = reserve.groupBy(col("reserve_type_id").alias("node")).agg(
        F.sum("reserve_amount").alias("amount")
    )
    subtree_totals = (
        paths.join(type_totals, "node", "left")
        .groupBy(col("ancestor").alias("reserve_type_id"))
        .agg(
            zero_if_null(money_sum(when(col("steps") == 0, col("amount")))).alias(
                "own_amount"
            ),
            zero_if_null(money_sum("amount")).alias("subtree_amount"),
        )
    )
    return root_and_depth.join(subtree_totals, "reserve_type_id")
