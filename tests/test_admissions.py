"""Tests for loading and cleaning admission results. All sheets, valid or malformed, are synthetic."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from tallyhouse.admissions import cleaning, preferences
from tallyhouse.admissions.loading import SHEET_HEADERS, import_sheets, sheet_name
from tallyhouse.sources.sheets import read_csv, write_csv
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_table
from tests.support import at, collect_multiset, create_df, physical_plan, rows, table

HEADER = ",".join(SHEET_HEADERS)


def create_students_df(spark, *entries):
    """Create a DataFrame of submitted forms from (score, preferences, assigned school) tuples."""
    columns = "overall_score", "school_preferences", "school_assigned"
    common = {"school_year": "2018-19", "submitted_at": at()}
    records = (
        {"student_id": n, **common, **dict(zip(columns, e))}
        for n, e in enumerate(entries)
    )
    return table(spark, "school_results", *records)


def deliver(input_dir, name, text):
    (input_dir / name).mkdir(parents=True)
    (input_dir / name / "export.csv").write_bytes(text.encode())


def assigned(results):
    return [school for (school,) in rows(results.select("school_assigned"))]


def test_assignment_rules_apply_different_conditions(spark):
    results = create_students_df(
        spark,
        (100, "A/B", None),
        (99, "A/B", None),
        (99, "A", " NONE "),
        (None, "A", None),
    )
    assert assigned(cleaning.assign_preference(results)) == [
        "A/B",
        "A/B",
        " NONE ",
        None,
    ]
    assert assigned(cleaning.assign_first_choice(results)) == [None, "A", "A", None]


def test_assignments_match_preview(spark):
    results = create_students_df(
        spark, *((99, choices, "none") for choices in ("A/B", " A ", ",B", None))
    )
    preview = rows(
        preferences.preview_first_choice(results).select(
            "comma_index", "preferred_school"
        )
    )
    assert preview == [(2, "A"), (0, " A "), (1, ""), (None, None)]
    assert assigned(cleaning.clean_results(results)) == [
        school for _, school in preview
    ]


def test_cleaning_is_idempotent_and_does_not_shuffle(spark, hostile_dir):
    cleaned = cleaning.clean_results(read_table(spark, hostile_dir, "school_results"))
    assert "Exchange" not in physical_plan(cleaned)
    assert collect_multiset(cleaning.clean_results(cleaned)) == collect_multiset(
        cleaned
    )


def test_demand_counts_each_form_once_per_school(spark):
    results = create_students_df(
        spark, (90, "/ École ,b/école", "ÉCOLE "), (90, "B", "c"), (90, None, "b")
    )
    demand = preferences.compute_school_demand(results).drop("school_year")
    assert collect_multiset(demand) == collect_multiset(
        [("école", 1, 1, 1), ("b", 2, 1, 0)]
    )


def test_csv_round_trip_preserves_text(spark, tmp_path):
    line_breaks = ["a\r\nb", "\r", "\n"]
    quotes = ['"', '""', 'a\\"b', "a\\"]
    texts = [*line_breaks, *quotes, " a ", "\t", "#x", ",", "é😀", "y" * 99_999]
    input_df = create_df(
        spark, "a string, t timestamp_ntz", *((t, at(microseconds=1)) for t in texts)
    )
    write_csv(input_df, str(tmp_path / "sheet"))
    loaded_df = read_csv(
        spark, str(tmp_path / "sheet"), input_df.columns, input_df.schema
    )
    assert collect_multiset(loaded_df) == collect_multiset(
        [(*row, None, None) for row in rows(input_df)]
    )


def test_malformed_rows_are_quarantined_with_raw_cells(spark, tmp_path):
    lines = [
        HEADER,
        '1,2018-04-03 09:00:00,0,99,"A,B",',
        "2,,K,99,A,",
        "3,,1",
        "4,,1,2,A,B,extra",
    ]
    deliver(tmp_path / "in", "Results [2018] & later", "﻿" + "\r\n".join(lines))
    deliver(tmp_path / "in", "Notes", "not a sheet")
    results = import_sheets(spark, tmp_path / "in", tmp_path / "out")
    submitted_at = datetime(2018, 4, 3, 9)
    assert rows(results.read()) == [
        (1, "[2018] & later", submitted_at, 0, 99, "A,B", None)
    ]
    rejected = {row.raw_cells[0]: row for row in results.read_rejected().collect()}
    assert rejected["2"].raw_cells == ["2", None, "K", "99", "A", None]
    assert rejected["2"].problem == "Entering Grade Level does not fit int"
    assert all(
        rejected[id_].problem.startswith("Wrong number of cells") for id_ in "34"
    )


def test_header_mismatch_fails_import_and_leaves_table_unchanged(spark, tmp_path):
    deliver(tmp_path / "in", "Results 2017-18", f"{HEADER}\n1,,,,,")
    import_sheets(spark, tmp_path / "in", tmp_path / "out")
    deliver(
        tmp_path / "in",
        "Results 2018-19",
        HEADER.replace("Overall", "Verbal") + "\n2,,,,,",
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        import_sheets(spark, tmp_path / "in", tmp_path / "out")
    assert rows(StoredTable(spark, tmp_path / "out").read().select("student_id")) == [
        (1,)
    ]


def test_import_handles_slash_in_year_and_nested_directories(spark, tmp_path):
    sheet = sheet_name("2017/18")
    deliver(tmp_path / "in", sheet, f"{HEADER}\n1,,,,,")
    deliver(tmp_path / "in", f"{sheet}/late/week=2", f"{HEADER}\n2,,,,,")
    results = import_sheets(spark, tmp_path / "in", tmp_path / "out").read()
    assert collect_multiset(
        results.select("student_id", "school_year")
    ) == collect_multiset([(1, "2017/18"), (2, "2017/18")])
