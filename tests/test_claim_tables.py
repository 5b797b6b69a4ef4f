"""Tests that claim jobs which write tables can be interrupted and rerun."""

import pyarrow.parquet as pq
import pytest
from tallyhouse.claims import jobs
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SchemaMismatchError, read_table
from tests.support import SimulatedCrash, collect_multiset, rows, write_tables


def test_resumed_run_skips_completed_tables(spark, hostile_dir, tmp_path, crash_before):
    crash_before("patient_totals", 1)
    with pytest.raises(SimulatedCrash):
        jobs.batch_run(spark, hostile_dir, tmp_path)
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path / "patient_totals").read()
    existing_files = set(tmp_path.rglob("*.parquet"))
    jobs.batch_run(spark, hostile_dir, tmp_path)
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert {path.relative_to(tmp_path).parts[0] for path in new_files} == {
        "patient_totals"
    }


def test_batch_run_validates_input_schema_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    reserve_path = tmp_path / "in" / "reserve.parquet" / "0.parquet"
    pq.write_table(
        pq.read_table(reserve_path).drop_columns("reserve_amount"), reserve_path
    )
    with pytest.raises(SchemaMismatchError, match="reserve.reserve_amount .* missing"):
        jobs.batch_run(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_every_worksheet_is_stored_or_rejected(spark, hostile_dir, tmp_path):
    jobs.best_case(spark, hostile_dir, tmp_path).collect()
    cases = StoredTable(spark, tmp_path / "medical_cases")
    rejected = cases.read_rejected()
    assert cases.schema.names == ["reserving_tool_id", "claim_number", "worst_case"]
    assert rows(rejected.select("claim_number").distinct()) == [("9" * 31,)]
    worksheets = read_table(spark, hostile_dir, "reserving_tool")
    assert cases.read().count() + rejected.count() == worksheets.count()


def test_backfill_halves_best_case_only(spark, hostile_dir, tmp_path):
    baseline = jobs.best_case(spark, hostile_dir, tmp_path)
    expected = baseline.withColumn("best_case", baseline.best_case / 2)
    assert collect_multiset(
        jobs.best_case_backfill(spark, hostile_dir, tmp_path)
    ) == collect_multiset(expected)


def test_reserve_types_get_sequential_ids_starting_at_one(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    jobs.add_reserve_type(spark, data_dir, output_dir)
    reserve_types = jobs.add_reserve_type(
        spark, data_dir, output_dir, description="travel", parent_id=5
    )
    assert collect_multiset(reserve_types) == collect_multiset(
        [(1, 1, "", "fatality misc", 10), (2, 1, "", "travel", 5)]
    )
