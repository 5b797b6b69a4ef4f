"""Exactly-once batch loading of reserve changes into persistent tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from tallyhouse.claims.terms import get_code_lookup, money_sum
from tallyhouse.functions.dates import month_start
from tallyhouse.operators.integrity import find_orphans
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import ScratchSpace
from tallyhouse.plans.sizing import broadcast_if_small
from tallyhouse.sources.schemas import (
    COUNT,
    DATE,
    ID,
    TIMESTAMP,
    MONEY_TOTAL,
    SCHEMAS,
    build_schema,
)
from tallyhouse.sources.stored import Batch, StoredTable

LEDGER_SCHEMA = StructType([*SCHEMAS["reserve"], *build_schema(entry_month=DATE)])
CLAIMANT_TOTALS_SCHEMA = build_schema(
    claimant_id=ID,
    total_incurred_amount=MONEY_TOTAL,
    change_count=COUNT,
    last_entered_on=TIMESTAMP,
)


def open_ledger(spark: SparkSession, path: str) -> StoredTable:
    """Open or create the table of reserve changes, partitioned by entry month."""
    return StoredTable.create(spark, path, LEDGER_SCHEMA, partition_by=["entry_month"])


def load_ledger(
    ledger: StoredTable,
    batch: Batch,
    reserve: DataFrame,
    claimant: DataFrame,
    claim_codes: DataFrame,
    staff: DataFrame,
) -> None:
    """Append a batch, rejecting each invalid row with its first foreign key violation.

    Null keys pass validation. Loaded and rejected rows are written in one pass and committed
    atomically. The wide rows are joined to the orphan claimant ids, which are usually few, rather
    than to the full claimant table.
    """
    if ledger.has_batch(batch):
        return
    with ScratchSpace(ledger.spark) as scratch:
        orphan_keys = scratch.save(
            find_orphans(reserve, ["claimant_id"], claimant, ["claimant_id"])
        )
        validated = _with_rejection_reasons(reserve, orphan_keys, claim_codes, staff)
        # Rebalance to write few files per month while still splitting skewed partitions.
        rebalanced = validated.hint("rebalance", "entry_month")
        ledger.append(rebalanced, batch, reject_when=col("reason").isNotNull())


def _with_rejection_reasons(
    reserve: DataFrame, orphan_keys: DataFrame, claim_codes: DataFrame, staff: DataFrame
) -> DataFrame:
    types = get_code_lookup(claim_codes, "reserve_type").withColumn(
        "has_type", lit(True)
    )
    users = staff.select(
        col("user_name").alias("entered_by"), lit(True).alias("has_user")
    )
    reason = (
        when(col("row_count").isNotNull(), "unknown_claimant")
        .when(
            col("reserve_type_id").isNotNull() & col("has_type").isNull(),
            "unknown_type",
        )
        .when(col("entered_by").isNotNull() & col("has_user").isNull(), "unknown_user")
    )
    return (
        skew_join(
            reserve, orphan_keys, ["claimant_id"], "left", spread_by=["reserve_id"]
        )
        .join(types, "reserve_type_id", "left")
        .join(broadcast_if_small(users), "entered_by", "left")
        .withColumn("entry_month", month_start("entered_on"))
        .select(*LEDGER_SCHEMA.names, reason.alias("reason"))
    )


def ledger_control_totals(ledger: StoredTable) -> DataFrame:
    """Return row counts and totals by month and ``outcome`` (``loaded`` or a rejection reason)."""
    loaded = ledger.read().withColumn("reason", lit("loaded"))
    return (
        loaded.unionByName(ledger.read_rejected(), allowMissingColumns=True)
        .groupBy("entry_month", col("reason").alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            money_sum("reserve_amount").alias("amount_total"),
        )
    )


def open_claimant_totals(spark: SparkSession, path: str) -> StoredTable:
    """Open or create the table of each claimant's total, change count and latest entry time."""
    return StoredTable.create(spark, path, CLAIMANT_TOTALS_SCHEMA, key=["claimant_id"])


def select_claimant_changes(reserve: DataFrame) -> DataFrame:
    """Return changes with a non-null claimant id, keeping only the columns needed for totals."""
    columns = "reserve_id", "claimant_id", "reserve_amount", "entered_on", "loaded_at"
    return reserve.where(col("claimant_id").isNotNull()).select(*columns)


def delivery_totals(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``select_claimant_changes`` output to the ``CLAIMANT_TOTALS_SCHEMA`` columns.

    ``by`` lists additional grouping columns.
    """
    return changes.groupBy("claimant_id", *by).agg(
        money_sum("reserve_amount").alias("total_incurred_amount"),
        count("*").alias("change_count"),
        F.max("entered_on").alias("last_entered_on"),
    )


def merge_claimant_totals(
    target: StoredTable, batch_totals: DataFrame, batch: Batch
) -> None:
    """Add a batch's ``delivery_totals`` to the stored totals, upserting only affected claimants."""
    merged = (
        target.read(matching=batch_totals.select("claimant_id"))
        .unionByName(batch_totals)
        .groupBy("claimant_id")
        .agg(
            money_sum("total_incurred_amount").alias("total_incurred_amount"),
            F.sum("change_count").alias("change_count"),
            F.max("last_entered_on").alias("last_entered_on"),
        )
    )
    target.upsert(merged, batch)
