"""Reading, creating and populating tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tallyhouse.claims.derived import CLAIM_NUMBER_TYPE
from tallyhouse.claims.terms import publishes
from tallyhouse.operators.inserts import (
    SessionTable,
    insert,
    insert_values,
    stage_table,
)
from tallyhouse.plans.checkpoints import resolve_output_dir
from tallyhouse.sources.schemas import (
    COUNT,
    DATE,
    ID,
    INTEGER,
    TIMESTAMP,
    TEXT,
    build_schema,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_validated_table, read_table


def all_worksheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT *``: read the entire worksheet table with its declared schema."""
    return read_table(spark, data_dir, "reserving_tool")


def reopenings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``CREATE TABLE``: write reopenings to a persistent table, then read it back by path."""
    schema = build_schema(
        claimant_id=ID, reopened_date=TIMESTAMP, reopened_reason_id=ID
    )
    table = StoredTable.create(spark, resolve_output_dir(spark), schema)
    reopened_df = read_validated_table(spark, data_dir, "claimant").where(
        col("reopened_date").isNotNull()
    )
    table.append(reopened_df.select(*schema.names))
    return StoredTable(spark, table.path).read()


def claim_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """``INSERT ... SELECT``: load open and publish events into one table, casting by position."""
    schema = build_schema(
        claim_number=CLAIM_NUMBER_TYPE, milestone=TEXT, reached_on=DATE
    )
    table = StoredTable.create(spark, resolve_output_dir(spark), schema)
    opened_df = read_validated_table(spark, data_dir, "claim")
    published_df = publishes(read_validated_table(spark, data_dir, "reserving_tool"))
    insert(table, opened_df.select("claim_number", lit("opened"), "opened_on"))
    insert(table, published_df.select("claim_number", lit("published"), "entered_on"))
    return table.read()


def applicants_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """``INSERT ... VALUES``: build a grade lookup from literals and count applicants per grade."""
    grades = StoredTable.create(
        spark, resolve_output_dir(spark), build_schema(grade=INTEGER, name=TEXT)
    )
    insert_values(
        grades, [(0, "Kindergarten"), (1, "First"), (2, "Second"), (3, "Third")]
    )
    insert_values(grades, [("Not given",)], columns=["name"])
    results = read_validated_table(spark, data_dir, "school_results")
    counts = results.groupBy("entering_grade_level").count()
    joined_df = counts.join(
        grades.read(), col("entering_grade_level").eqNullSafe(col("grade"))
    )
    return joined_df.select("name", "count").toDF("grade_name", "applicants")


def often_republished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table variable: stage per-claim publish counts and reuse them to find those above average."""
    published_df = publishes(read_validated_table(spark, data_dir, "reserving_tool"))
    counts = published_df.groupBy("claim_number").count()
    staging_table = stage_table(
        counts, build_schema(claim_number=TEXT, publish_count=COUNT)
    )
    avg_publish_count = staging_table.read().agg(avg("publish_count")).scalar()
    return staging_table.read().where(col("publish_count") > avg_publish_count)


def claims_by_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporary table: stage per-claim claimant counts, query them in SQL, then drop the table."""
    name = f"headcounts_{uuid4().hex}"
    schema = build_schema(claim_id=ID, claimants=COUNT)
    claimant = read_validated_table(spark, data_dir, "claimant").where(
        col("claim_id").isNotNull()
    )
    with SessionTable(spark, name, schema, primary_key=["claim_id"]) as temp_table:
        temp_table.insert(claimant.groupBy("claim_id").count())
        return spark.sql(
            f"SELECT claimants, count(*) AS claims FROM {name} GROUP BY claimants"
        )
