"""Tests for inserts, updates, deletes, key constraints and validation rules."""

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import VarcharType

from tallyhouse.operators import changes, inserts, integrity
from tallyhouse.operators.integrity import IntegrityError, Rule
from tallyhouse.sources.schemas import DOUBLE, ID, build_schema
from tallyhouse.sources.stored import Batch, StoredTable
from tallyhouse.sources.tables import SchemaMismatchError
from tests.support import SimulatedCrash, collect_multiset, create_df, rows

PRICES_SCHEMA = build_schema(code=VarcharType(3), price=DOUBLE)


@pytest.fixture
def prices(spark, tmp_path):
    return StoredTable.create(spark, tmp_path / "prices", PRICES_SCHEMA)


@pytest.fixture
def pairs(spark):
    return create_df(spark, "a long, b long", (1, 10), (2, 20), (None, 30))


def test_update_reads_old_values_and_skips_null_conditions(pairs):
    swapped = changes.update_where(pairs, {"a": col("b"), "b": col("a")}, col("a") < 2)
    assert rows(swapped) == [(10, 1), (2, 20), (None, 30)]


def test_update_preserves_schema(pairs):
    assert changes.update_where(pairs, {"b": lit("7")}).dtypes == pairs.dtypes
    with pytest.raises(ValueError, match="unknown columns c"):
        changes.update_where(pairs, {"c": lit(1)})


def test_update_from_overwrites_with_null_and_ignores_unmatched_source_rows(
    spark, pairs
):
    source = create_df(spark, "a long, new long", (1, None), (None, 5), (9, 1), (9, 2))
    updated = changes.update_from(pairs, source, ["a"], {"b": col("new")})
    assert collect_multiset(updated) == collect_multiset(
        [(1, None), (2, 20), (None, 30)]
    )


def test_update_from_fails_on_multiple_matches(spark, pairs):
    source = create_df(spark, "a long, new long", (1, 5), (1, 5))
    with pytest.raises(SparkRuntimeException, match="several source rows match"):
        changes.update_from(pairs, source, ["a"], {"b": col("new")}).collect()


def test_delete_keeps_rows_with_null_condition(pairs):
    assert rows(changes.delete_where(pairs, col("a") == 1)) == [(2, 20), (None, 30)]


def test_audited_delete_recovers_from_crash_between_writes(
    spark, pairs, tmp_path, crash_before
):
    table = inserts.stage_table(pairs, pairs.schema, tmp_path / "pairs")
    audit = StoredTable.create(spark, tmp_path / "audit", build_schema(b=ID))
    crash_before("pairs", 2)
    with pytest.raises(SimulatedCrash):
        changes.delete_with_audit(table, col("a") > 0, audit, Batch("cleanup"))
    changes.delete_with_audit(table, col("a") > 0, audit, Batch("cleanup"))
    assert (rows(table.read()), collect_multiset(audit.read())) == (
        [(None, 30)],
        collect_multiset([(10,), (20,)]),
    )


def test_insert_resolves_columns_by_position_and_casts_types(spark, prices):
    inserts.insert(prices, create_df(spark, "price int, code int", (7, 2)))
    assert rows(prices.read()) == [("7", 2.0)]
    with pytest.raises(SchemaMismatchError):
        inserts.insert(prices, create_df(spark, "code string", ("a",)))


def test_rejected_rows_report_first_violated_rule(spark, prices):
    input_rows = [("😀😀😀", None), (None, 1.0), ("long", 1.0), ("long", -1.0)]
    negative_price_rule = Rule(col("price") < 0, "Negative price")
    inserts.insert(
        prices,
        create_df(spark, "code string, price double", *input_rows),
        [negative_price_rule],
    )
    assert collect_multiset(inserts.insert_outcomes(prices)) == collect_multiset(
        [
            ("😀😀😀", None, True, None, None),
            (None, 1.0, True, None, None),
            ("long", 1.0, False, "22001", "code has over 3 characters"),
            ("long", -1.0, False, "45000", "Negative price"),
        ]
    )


def test_strict_insert_writes_nothing_if_any_row_is_rejected(spark, prices, tmp_path):
    input_df = create_df(spark, "code string, price double", ("ok", 1.0), ("long", 1.0))
    with pytest.raises(IntegrityError) as exc_info:
        inserts.insert(prices, input_df, strict=True)
    assert exc_info.value.sql_state == "22001"
    assert not (tmp_path / "prices" / "data").exists()


def test_insert_values_fills_omitted_columns_with_null(prices):
    inserts.insert_values(prices, [("a", 1), ("", None)])
    inserts.insert_values(prices, [(2.5,)], columns=["price"])
    inserts.insert_values(prices, [])
    assert collect_multiset(prices.read()) == collect_multiset(
        [("a", 1.0), ("", None), (None, 2.5)]
    )


def test_stage_table_overwrites_existing_rows(pairs, tmp_path):
    inserts.stage_table(pairs, pairs.schema, tmp_path)
    assert rows(
        inserts.stage_table(pairs.where("a = 1"), pairs.schema, tmp_path).read()
    ) == [(1, 10)]


def test_session_table_enforces_primary_key_and_results_stay_readable_after_exit(
    spark, pairs
):
    with inserts.SessionTable(
        spark, "A&B 1-2", pairs.schema, primary_key=["a"]
    ) as table:
        assert rows(table.read()) == []
        table.insert(pairs.where("a = 1"))
        for invalid_df in (pairs.where("a is not null"), pairs.where("a is null")):
            with pytest.raises(IntegrityError, match="primary key"):
                table.insert(invalid_df)
        result = spark.sql("SELECT * FROM `A&B 1-2`")
    assert rows(result) == [(1, 10)]
    with pytest.raises(AnalysisException):
        spark.table("`A&B 1-2`")


def test_composite_keys_containing_null_are_reported_together(spark):
    keys = create_df(
        spark, "a int, b int", (1, 1), (1, 1), (1, 2), (1, None), (None, 2)
    )
    assert collect_multiset(
        integrity.find_key_violations(keys, ["a", "b"])
    ) == collect_multiset([(1, 1, 2), (None, None, 2)])


def test_foreign_key_check_ignores_null_keys_and_duplicate_parents(spark, pairs):
    parents = create_df(spark, "id long", (1,), (1,), (None,))
    assert rows(integrity.find_orphans(pairs, ["a"], parents, ["id"])) == [(2, 1)]
    with pytest.raises(IntegrityError, match="foreign key"):
        integrity.require_foreign_key(pairs, ["a"], parents, ["id"])
