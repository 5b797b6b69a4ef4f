"""Recipes for modifying tables and emulating SQL constraints and triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.claims.terms import codes
from tallyhouse.operators.batches import batch_of
from tallyhouse.operators.changes import (
    delete_where,
    delete_with_audit,
    update_from,
    update_where,
)
from tallyhouse.operators.inserts import insert, insert_outcomes, stage_table
from tallyhouse.operators.integrity import Rule, find_key_violations, find_orphans
from tallyhouse.plans.checkpoints import resolve_output_dir
from tallyhouse.sources.schemas import ID, TIMESTAMP, SCHEMAS, TEXT, build_schema
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_validated_table, read_table


def blank_middle_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``UPDATE ... WHERE``: replace patients' null middle names with empty strings.

    This prevents a null middle name from making the concatenated full name null.
    """
    is_missing_middle_name = col("patient_id").isNotNull() & col("middle_name").isNull()
    claimant = read_table(spark, data_dir, "claimant")
    return update_where(claimant, {"middle_name": lit("")}, is_missing_middle_name)


def escalated_claims(
    spark: SparkSession, data_dir: str, office_id: int = 1
) -> DataFrame:
    """``UPDATE ... FROM``: reassign claims from one office's examiners to their supervisors."""
    staff = read_table(spark, data_dir, "staff").where(col("office_id") == office_id)
    examiners = staff.withColumnRenamed("user_name", "examiner_code")
    claim = read_table(spark, data_dir, "claim")
    return update_from(
        claim, examiners, ["examiner_code"], {"examiner_code": col("supervisor")}
    )


def nonzero_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``DELETE ... WHERE``: delete reserve changes with a zero amount, keeping null amounts."""
    return delete_where(
        read_table(spark, data_dir, "reserve"), col("reserve_amount") == 0
    )


def claims_with_closing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ALTER TABLE ... ADD``: add a null column to the stored claims without rewriting data."""
    table = stage_table(read_table(spark, data_dir, "claim"), SCHEMAS["claim"])
    table.add_column("closed_on", TIMESTAMP)
    return table.read()


def patients_repeated_on_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """``PRIMARY KEY`` check: find claim and patient pairs that fail to identify a unique claimant."""
    return find_key_violations(
        read_table(spark, data_dir, "claimant"), ["claim_id", "patient_id"]
    )


def unlisted_reserve_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """``FOREIGN KEY`` check: find reserve types that are used but missing from the code table."""
    reserve_types = codes(read_table(spark, data_dir, "claim_codes"), "reserve_type")
    key = ["reserve_type_id"]
    return find_orphans(read_table(spark, data_dir, "reserve"), key, reserve_types, key)


def vetted_worksheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``BEFORE INSERT`` triggers as rules: insert each worksheet or report its first violation."""
    rules = [
        Rule(col("claim_number").isNull(), "A worksheet needs a claim number"),
        Rule(col("is_published") & (col("medical_amount") <= 0), "Nothing to publish"),
    ]
    table = StoredTable.create(
        spark, resolve_output_dir(spark), SCHEMAS["reserving_tool"]
    )
    insert(table, read_validated_table(spark, data_dir, "reserving_tool"), rules)
    return insert_outcomes(table).select(
        "reserving_tool_id", "accepted", "sql_state", "message"
    )


def discarded_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``AFTER DELETE`` trigger: delete unpublished worksheets and return the audit log."""
    worksheets = stage_table(
        read_validated_table(spark, data_dir, "reserving_tool"),
        SCHEMAS["reserving_tool"],
    )
    audit_schema = build_schema(reserving_tool_id=ID, claim_number=TEXT)
    audit = StoredTable.create(spark, resolve_output_dir(spark), audit_schema)
    batch = batch_of("discard drafts", worksheets.read())
    delete_with_audit(worksheets, ~col("is_published"), audit, batch)
    return audit.read()
