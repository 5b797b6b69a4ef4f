"""Typed tables derived from the claim data, and the restartable job that builds them.

Amounts are summed exactly and cast to double only on write. Rows with a string that exceeds its
column's length limit are quarantined and can be read with ``StoredTable.read_rejected``.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit, trim
from pyspark.sql.types import StructType, VarcharType

from tallyhouse.claims.terms import (
    ESTIMATE_COLUMNS,
    FATALITY_TYPE,
    claimant_totals,
    codes,
    with_claim,
)
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.text import joined
from tallyhouse.operators.batches import batch_of, prepare_batch
from tallyhouse.operators.changes import update_from
from tallyhouse.operators.inserts import SessionTable, insert, insert_values
from tallyhouse.operators.integrity import require_foreign_key, require_primary_key
from tallyhouse.plans.checkpoints import ScratchSpace, materialize
from tallyhouse.sources.schemas import (
    DOUBLE,
    ID,
    INTEGER,
    TIMESTAMP,
    TEXT,
    build_schema,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_validated_tables

CLAIM_NUMBER_TYPE = VarcharType(30)
PATIENT_NAME_TYPE = VarcharType(255)

TOTAL_INCURRED_SCHEMA = build_schema(
    claimant_id=ID, claim_number=CLAIM_NUMBER_TYPE, total_incurred_amount=DOUBLE
)
PATIENT_TOTALS_SCHEMA = build_schema(
    claim_number=CLAIM_NUMBER_TYPE,
    total_reserve_amount=DOUBLE,
    patient_name=PATIENT_NAME_TYPE,
)
MEDICAL_CASES_SCHEMA = build_schema(
    reserving_tool_id=ID, claim_number=CLAIM_NUMBER_TYPE, worst_case=DOUBLE
)
LARGEST_PUBLISHES_SCHEMA = build_schema(
    reserving_tool_id=ID,
    claim_number=CLAIM_NUMBER_TYPE,
    published_date=TIMESTAMP,
    total_reserving_amount=DOUBLE,
)
RESERVE_TYPES_SCHEMA = build_schema(
    reserve_type_id=ID, flag=INTEGER, code=TEXT, description=TEXT, parent_id=ID
)

# Worst-case and best-case multipliers for a medical estimate.
WORST_CASE_FACTOR = 2
BEST_CASE_FACTOR = Decimal("0.5")

# Each derived table is loaded by one batch with this name, and reloaded when its input changes.
_FILL_BATCH = "fill"


def incurred_by_claimant(
    reserve: DataFrame, claimant: DataFrame, claim: DataFrame
) -> DataFrame:
    """Return the claim number, patient and total per claimant with a claim and reserve changes."""
    patient_name = trim(joined(" ", "last_name", "first_name", "middle_name")).alias(
        "patient_name"
    )
    return (
        claimant_totals(reserve)
        .join(with_claim(claimant, claim, "claim_number"), "claimant_id")
        .select(
            "claimant_id", "claim_number", "patient_id", patient_name, "total_amount"
        )
    )


def total_incurred(incurred: DataFrame) -> DataFrame:
    """Select the columns for ``TOTAL_INCURRED_SCHEMA`` from the ``incurred_by_claimant`` output."""
    return incurred.select("claimant_id", "claim_number", "total_amount")


def patient_totals(incurred: DataFrame) -> DataFrame:
    """Return rows for ``PATIENT_TOTALS_SCHEMA``, merging patients by claim number and name."""
    return (
        incurred.where(col("patient_id").isNotNull())
        .groupBy("claim_number", "patient_name")
        .agg(F.sum("total_amount").alias("total_amount"))
        .select("claim_number", "total_amount", "patient_name")
    )


def largest_publishes(reserving_tool: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` published worksheets by total, for ``LARGEST_PUBLISHES_SCHEMA``.

    A worksheet's total is null if any of its amounts is null.
    """
    total = sum(col(column) for column in ESTIMATE_COLUMNS).alias("total")
    # Materialized on its own, the limit avoids a full sort; a later write's plan may add one.
    return materialize(
        reserving_tool.where("is_published")
        .select("reserving_tool_id", "claim_number", "entered_on", total)
        .orderBy(desc_nulls_last("total"), "reserving_tool_id")
        .limit(k)
    )


def create_total_incurred_table(
    spark: SparkSession, name: str, path: str | None = None
) -> SessionTable:
    """Create an empty session table for total incurred amounts, keyed by claimant."""
    return SessionTable(
        spark, name, TOTAL_INCURRED_SCHEMA, primary_key=["claimant_id"], path=path
    )


def store_medical_cases(reserving_tool: DataFrame, path: str) -> StoredTable:
    """Write each worksheet's worst-case medical reserve, unless ``path`` is already up to date."""
    table = StoredTable.create(reserving_tool.sparkSession, path, MEDICAL_CASES_SCHEMA)
    _populate_medical_cases(table, reserving_tool)
    return table


def _populate_medical_cases(table: StoredTable, reserving_tool: DataFrame) -> None:
    key_columns = ["reserving_tool_id"]
    worst_case = (col("medical_amount") * WORST_CASE_FACTOR).alias("worst_case")
    cases = reserving_tool.select(*key_columns, "claim_number", worst_case)
    batch_rows, batch = prepare_batch(table, _FILL_BATCH, cases)
    if table.has_batch(batch, replacing=True):
        return
    require_foreign_key(cases, key_columns, reserving_tool, key_columns)
    added_columns = (
        lit(None).alias(name)
        for name in table.schema.names[len(MEDICAL_CASES_SCHEMA) :]
    )
    insert(table, batch_rows.select("*", *added_columns), overwrite=True, batch=batch)


def with_best_case(cases: DataFrame) -> DataFrame:
    """Add a ``best_case`` column equal to half the worst case, computed on read."""
    return cases.withColumn("best_case", col("worst_case") / 2)


def backfill_best_case(cases: StoredTable, reserving_tool: DataFrame) -> None:
    """Add ``best_case`` to the stored cases and backfill it with half the worksheet's estimate.

    This is a quarter of the worst case, so it is more optimistic than ``with_best_case``.
    """
    cases.add_column("best_case", DOUBLE)
    updates = {"best_case": col("medical_amount") * BEST_CASE_FACTOR}
    cases.replace(
        update_from(cases.read(), reserving_tool, ["reserving_tool_id"], updates)
    )


def store_reserve_types(claim_codes: DataFrame, path: str) -> StoredTable:
    """Write an appendable copy of the reserve types, unless ``path`` already has one."""
    columns = "reserve_type_id", "flag", "code", "reserve_type_desc", "parent_id"
    table = StoredTable.create(claim_codes.sparkSession, path, RESERVE_TYPES_SCHEMA)
    reserve_types = codes(claim_codes, "reserve_type").select(*columns)
    insert(table, reserve_types, batch=batch_of(_FILL_BATCH, reserve_types))
    return table


def add_reserve_type(
    reserve_types: StoredTable,
    description: str,
    parent_id: int | None = FATALITY_TYPE,
    code: str = "",
    flag: int = 1,
) -> int:
    """Append a reserve type with the next available id, and return that id."""
    new_id = (
        reserve_types.read().agg(zero_if_null(F.max("reserve_type_id")) + 1).first()[0]
    )
    insert_values(reserve_types, [(new_id, flag, code, description, parent_id)])
    return new_id


def build_all(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Build the four derived tables under ``output_dir`` and return their control totals.

    Input schemas are validated before anything is written. Each table is written atomically, and a
    rerun into the same directory builds only the tables that were not completed or whose input has
    changed.
    """
    input_names = "reserve", "claimant", "claim", "reserving_tool"
    reserve, claimant, claim, reserving_tool = read_validated_tables(
        spark, input_dir, *input_names
    ).values()

    def create_output_table(name: str, schema: StructType) -> StoredTable:
        return StoredTable.create(spark, f"{output_dir}/{name}", schema, deferred=True)

    cases = create_output_table("medical_cases", MEDICAL_CASES_SCHEMA)
    _populate_medical_cases(cases, reserving_tool)

    largest = create_output_table("largest_publishes", LARGEST_PUBLISHES_SCHEMA)
    batch = batch_of(_FILL_BATCH, reserving_tool)
    if not largest.has_batch(batch, replacing=True):
        insert(largest, largest_publishes(reserving_tool), overwrite=True, batch=batch)

    totals = create_output_table("total_incurred", TOTAL_INCURRED_SCHEMA)
    patients = create_output_table("patient_totals", PATIENT_TOTALS_SCHEMA)
    batch = batch_of(
        _FILL_BATCH, reserve.select("claimant_id", "reserve_amount"), claimant, claim
    )
    if not all(table.has_batch(batch, replacing=True) for table in (totals, patients)):
        with ScratchSpace(spark) as scratch:
            incurred = scratch.save(incurred_by_claimant(reserve, claimant, claim))
            require_primary_key(incurred, ["claimant_id"])
            insert(totals, total_incurred(incurred), overwrite=True, batch=batch)
            insert(patients, patient_totals(incurred), overwrite=True, batch=batch)

    return reduce(
        DataFrame.union,
        map(_compute_control_totals, [totals, patients, cases, largest]),
    )


def _compute_control_totals(table: StoredTable) -> DataFrame:
    """Return a table's row count and amount total, summed as decimals for deterministic results."""
    amount_column = next(
        field.name for field in table.schema if field.dataType == DOUBLE
    )
    return table.read().agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        F.sum(col(amount_column).cast("decimal(38,4)"))
        .cast(DOUBLE)
        .alias("amount_total"),
    )
