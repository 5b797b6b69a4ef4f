"""Streaming claim tables built from reserve changes, claim log entries and worksheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_date, when

from tallyhouse.claims.terms import (
    PUBLISH_ORDER,
    assignments,
    with_reserve_bucket,
    claimant_totals,
    select_examiners,
    money_sum,
    publishes,
    with_claim,
)
from tallyhouse.functions.dates import calendar_days_between
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.plans.checkpoints import materialize
from tallyhouse.plans.pruning import pruned_to
from tallyhouse.sources.schemas import (
    BOOLEAN,
    ID,
    TIMESTAMP,
    MONEY_TOTAL,
    TEXT,
    build_schema,
)
from tallyhouse.sources.stored import Batch, StoredTable
from tallyhouse.streaming.feed import StreamingTableWriter
from tallyhouse.streaming.journal import Journal

INCURRED_SCHEMA = build_schema(
    claimant_id=ID,
    claim_number=TEXT,
    total_incurred_amount=MONEY_TOTAL,
    at_limit=BOOLEAN,
)
CURRENT_EXAMINERS_SCHEMA = build_schema(
    claim_id=ID, current_examiner=TEXT, assigned_date=TIMESTAMP
)

# A change normally arrives in the next nightly extract, one calendar day after it was entered.
_DEFAULT_DELAY_DAYS = 1


def total_incurred(
    reserve: DataFrame,
    claimant: DataFrame,
    claim: DataFrame,
    staff: DataFrame,
    path: str,
) -> StreamingTableWriter:
    """Maintain each claimant's total incurred, flagging totals at or above the examiner's limit.

    Only ``reserve`` is a stream. The static tables are joined once into a narrow lookup table.
    """
    table = StoredTable.create(
        reserve.sparkSession, path, INCURRED_SCHEMA, key=["claimant_id"]
    )
    claimants = with_claim(claimant, claim, "claim_number", "examiner_code").join(
        select_examiners(staff, "reserve_limit"), "examiner_code", "left"
    )
    lookup = materialize(
        claimants.select("claimant_id", "claim_number", "reserve_limit")
    )
    at_limit = (col("total_amount") >= col("reserve_limit")).eqNullSafe(True)

    def process_batch(totals: DataFrame, batch: Batch) -> None:
        enriched = totals.join(
            pruned_to(lookup, totals.select("claimant_id")), "claimant_id"
        )
        updates = enriched.select(
            "claimant_id", "claim_number", "total_amount", at_limit
        )
        table.upsert(updates.toDF(*INCURRED_SCHEMA.names), batch)

    return StreamingTableWriter(claimant_totals(reserve), table, process_batch)


def daily_buckets(
    reserve: DataFrame, claim_codes: DataFrame, path: str
) -> StreamingTableWriter:
    """Aggregate reserve changes by entry day and bucket, including a count of late arrivals.

    A late row updates the totals for the day it was entered.
    """
    is_late = calendar_days_between("entered_on", "loaded_at") > _DEFAULT_DELAY_DAYS
    totals = (
        with_reserve_bucket(reserve.where(col("entered_on").isNotNull()), claim_codes)
        .groupBy(to_date("entered_on").alias("entry_day"), "bucket")
        .agg(
            count("*").alias("change_count"),
            money_sum("reserve_amount").alias("net_amount"),
            count_if(is_late).alias("late_count"),
        )
    )
    table = StoredTable.create(
        reserve.sparkSession, path, totals.schema, key=["entry_day", "bucket"]
    )
    return StreamingTableWriter(totals, table, table.upsert, writes_through=True)


def first_last_publish(reserving_tool: DataFrame, path: str) -> StreamingTableWriter:
    """Maintain the first and last published estimate for each claim number.

    A late-arriving estimate may become the first.
    """
    estimate = struct(*PUBLISH_ORDER, "medical_amount")
    summary = (
        publishes(reserving_tool)
        .groupBy("claim_number")
        .agg(
            F.min(estimate).alias("first"),
            F.max(estimate).alias("last"),
            count("*").alias("n"),
        )
        .select(
            "claim_number",
            col("first.entered_on").alias("first_publish_date"),
            col("last.entered_on").alias("last_publish_date"),
            col("first.medical_amount").alias("first_medical_amount"),
            col("last.medical_amount").alias("last_medical_amount"),
            col("n").alias("publish_count"),
        )
    )
    table = StoredTable.create(
        reserving_tool.sparkSession, path, summary.schema, key=["claim_number"]
    )
    return StreamingTableWriter(summary, table, table.upsert, writes_through=True)


def current_examiner(claim_log: DataFrame, path: str) -> StreamingTableWriter:
    """Maintain the distinct examiners at each claim's latest assignment time.

    Updates are computed without reading the target table.
    """
    key = ["claim_id", "current_examiner"]
    table = StoredTable.create(
        claim_log.sparkSession, path, CURRENT_EXAMINERS_SCHEMA, key=key
    )
    assignment_events = assignments(claim_log).toDF(*CURRENT_EXAMINERS_SCHEMA.names)
    journal = Journal(
        assignment_events, ["claim_id"], "assigned_date", f"{path}/journal"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.upsert(
            _get_examiner_changes(journal.record(batch_df)),
            batch,
            delete_when=~col("leads"),
        )

    return StreamingTableWriter(journal.changes(), table, process_batch)


def _get_examiner_changes(history: DataFrame) -> DataFrame:
    """Return the examiners a batch inserts, updates or deletes. ``leads`` marks current ones."""
    assigned_date = col("assigned_date")
    previous_date = col("earlier")
    latest = history.groupBy("claim_id", "current_examiner").agg(
        F.max(assigned_date).alias("assigned_date"),
        F.max(when(~col("is_new"), assigned_date)).alias("earlier"),
    )
    max_dates = {"now": F.max(assigned_date), "before": F.max(previous_date)}
    with_max_dates = with_group_aggregates(
        latest, ["claim_id"], ["current_examiner"], history, **max_dates
    )
    is_current = assigned_date == col("now")
    has_changed = when(is_current, ~assigned_date.eqNullSafe(previous_date)).otherwise(
        previous_date == col("before")
    )
    return with_max_dates.where(has_changed).withColumn("leads", is_current)
