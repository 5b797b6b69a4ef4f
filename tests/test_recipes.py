"""Tests for every recipe against hand-computed results, using synthetic rows with nulls and ties."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.catalog import get_all_jobs
from tests.support import at, collect_multiset, records, rows, write_tables

MON = at()
TUE = at(hours=12, minutes=1)
LATE = at(days=400)

TABLES = {
    "claim_codes": records(
        "kind code_id description parent_id",
        ("office", 1, "Reno", None),
        ("claimant_type", 1, "Other", None),
        ("claim_status", 1, "Open", None),
        ("reserve_type", 1, None, None),
        ("reserve_type", 2, None, None),
        ("reserve_type", 6, None, 2),
    ),
    "staff": records(
        "user_name title supervisor office_id",
        ("ann", "Examiner", "bob", 1),
        ("bob", None, "cat", 2),
        ("cat", "Manager", None, 1),
    ),
    "claim": records(
        "claim_id claim_number examiner_code opened_on",
        (1, "7-1", "ann", MON),
        (2, "8", "cat", LATE),
        (3, None, "gone", None),
    ),
    "claimant": records(
        "claimant_id claim_id claimant_type_id claim_status_id reopened_reason_id reopened_date "
        "patient_id last_name middle_name",
        (10, 1, 1, 1, None, None, 5, " Li\t ", None),
        (11, 1, 9, 2, None, TUE, 5, None, " "),
        (12, None, 1, 2, 1, MON, None, "Ng", None),
    ),
    "reserve": records(
        "reserve_id claimant_id reserve_type_id reserve_amount entered_by entered_on note",
        (1, 10, 1, 100, "ann", TUE, "a\nb\n"),
        (2, 10, 6, 100, "ann", MON, None),
        (3, 11, 6, -150, None, None, None),
        (4, 11, 9, None, None, MON, ""),
        (5, None, None, 0, "ann", MON, None),
    ),
    "claim_log": records(
        "pk field_name new_value entry_date",
        (1, "ExaminerCode", "ann", MON),
        (1, "examinercode ", "ann", TUE),
        (2, "ExaminerCode", None, MON),
        (2, " ExaminerCode", "cat", MON),
    ),
    "reserving_tool": records(
        "reserving_tool_id claim_number entered_on is_published "
        "medical_amount td_amount pd_amount expense_amount",
        (1, "7-1", TUE, True, 2.01, 1, 2, 4.02),
        (2, "7-1", TUE, True, 0, None, 2, 3),
        (3, "9", MON, True, 8, 0, 0, None),
        (4, None, MON, False, None, 1, 1, 1),
        (5, "8", None, None, -2.01, 0, 0, 0),
    ),
    "school_results": records(
        "student_id entering_grade_level overall_score school_preferences school_assigned",
        (1, 0, 99, "é/B,C", "B"),
        (2, 0, None, "A", None),
        (3, None, None, None, ""),
        (4, 7, 98, ",", None),
        school_year="y",
    ),
    "accounts": records(
        "id username first_name last_name",
        (1, "a.b.c", "Ada", ""),
        (2, "solo", None, "Ng"),
    ),
    "photos": records("id user_id created_at", (1, 1, MON), (2, 1, TUE), (3, 9, None)),
    "activity": records(
        "event_id kind rating created_at",
        *[(1, "review", 1, MON)] * 2,
        (2, "review", None, MON),
        (3, "review", 9, LATE),
        (4, "like", None, TUE),
        user_id=1,
    ),
}

# Maps each recipe to the columns to compare and their expected rows.
EXPECTED = {
    "all_worksheets": (
        "reserving_tool_id td_amount",
        [(1, 1), (2, None), (3, 0), (4, 1), (5, 0)],
    ),
    "reopenings_table": ("*", [(11, TUE, None), (12, MON, 1)]),
    "claim_milestones": (
        "*",
        [
            ("7-1", "opened", MON.date()),
            ("8", "opened", LATE.date()),
            (None, "opened", None),
        ]
        + [*[("7-1", "published", TUE.date())] * 2, ("9", "published", MON.date())],
    ),
    "applicants_by_grade": ("*", [("Kindergarten", 2), ("Not given", 1)]),
    "often_republished": ("*", [("7-1", 2)]),
    "claims_by_headcount": ("*", [(2, 1)]),
    "worksheets_with_disability": (
        "disability_amount",
        [(3,), (None,), (0,), (2,), (0,)],
    ),
    "mid_sized_changes": ("*", [(2, 6, 100)]),
    "open_claimants": ("*", [(10, 1, None), (12, 2, 1)]),
    "changes_on_bucket_types": ("*", [(1, 1, 100)]),
    "unassigned_students": ("*", [(2, None), (4, 98)]),
    "field_history": ("pk new_value", [(1, "ann"), (1, "ann"), (2, None)]),
    "change_directions": (
        "*",
        [
            (1, "increase"),
            (2, "increase"),
            (3, "release"),
            (4, "no effect"),
            (5, "no effect"),
        ],
    ),
    "claimants_by_change_count": ("*", [(2, 2)]),
    "claims_opened_by": ("*", [(1, MON)]),
    "photos_with_owners": ("*", [(1, 1, "a.b.c"), (2, 1, "a.b.c")]),
    "claims_with_examiner_titles": (
        "claim_id title",
        [(1, "Examiner"), (2, "Manager"), (3, None)],
    ),
    "claimant_directory": (
        "*",
        [(10, "7-1", "Reno", "Other", "Open"), (11, "7-1", "Reno", None, None)],
    ),
    "claim_escalation_paths": ("*", [(1, "ann", "bob", "cat")]),
    "assignments_of_stored_examiners": ("*", [(1, "7-1", "ann", 2, TUE)]),
    "published_claims": ("*", [("7-1", 1)]),
    "claims_without_claimants": ("*", [(2, "8"), (3, None)]),
    "workload_shares": ("*", [("ann", 3, 0.6), (None, 2, 0.4)]),
    "claimants_in_every_bucket": ("*", [(10, 2)]),
    "log_entries_per_field": (
        "*",
        [("ExaminerCode", 2, 1), ("examinercode ", 1, 1), (" ExaminerCode", 1, 1)],
    ),
    "reserves_by_claimant_and_type": (
        "*",
        [(10, 1, 100), (10, 6, 100), (11, 6, -150), (11, 9, None), (None, None, 0)],
    ),
    "mean_scores": ("*", [("y", 0, 99), ("y", None, None), ("y", 7, 98)]),
    "user_extremes": ("*", [("ann", 0, 100, MON, TUE), (None, -150, -150, MON, MON)]),
    "reserve_control_total": ("*", [(5, 50)]),
    "monthly_activity": (
        "*",
        [
            (MON.date(), "review", 3),
            (date(2019, 2, 1), "review", 1),
            (MON.date(), "like", 1),
        ],
    ),
    "photos_per_account": ("*", [(1, "a.b.c", 2)]),
    "shared_claims": ("*", [(1, 2)]),
    "types_used_by_users": (
        "*",
        [("ann", 1), ("ann", 6), (None, 6), (None, 9), ("ann", None)],
    ),
    "buckets_by_user": (
        "entered_by medical td pd",
        [("ann", 100, 100, None), (None, None, -150, None)],
    ),
    "bucket_totals": ("*", [(1, 100), (2, -50)]),
    "changes_with_claimant_dates": (
        "reserve_id first_entered_on last_entered_on",
        [(1, MON, TUE), (2, MON, TUE), (3, MON, MON), (4, MON, MON), (5, MON, MON)],
    ),
    "latest_worksheets": ("reserving_tool_id", [(1,), (2,), (3,)]),
    "first_and_last_ratings": ("*", [(1, MON, 1, LATE, 9), (1, MON, None, LATE, 9)]),
    "claimant_shares": ("claimant_id total share", [(10, 50, 4), (11, 50, -3)]),
    "changes_by_amount": ("*", [(1, 100), (2, 100), (5, 0), (3, -150), (4, None)]),
    "largest_changes": ("reserve_id", [(1,), (2,), (5,), (3,), (4,)]),
    "estimates_without_gaps": (
        "td_amount pd_amount",
        [(1, 2), (0, 2), (0, 0), (1, 1), (0, 0)],
    ),
    "full_names": ("*", [(1, "Ada "), (2, None)]),
    "trimmed_patient_names": (
        "last_name middle_name",
        [("Li\t", None), (None, ""), ("Ng", None)],
    ),
    "single_line_notes": ("*", [(1, "a b "), (4, "")]),
    "delimiter_positions": ("*", [(1, 4, 2), (2, 0, 0), (3, None, None), (4, 1, 0)]),
    "claim_number_stems": ("*", [(1, "7"), (2, "8"), (3, None)]),
    "username_stems": ("*", [(1, "a"), (2, "solo")]),
    "worksheet_sums": (
        "total_amount medical_less_expense doubled_medical",
        [
            tuple(map(Decimal, sums.split()))
            for sums in ("9.03 -2.01 4.02", "-2.01 -2.01 -4.02")
        ]
        + [(None, -3, 0), (None, None, 16), (None, None, None)],
    ),
    "expense_ratios": ("*", [(1, 2), (2, None), (3, None), (4, None), (5, 0)]),
    "halved_estimates": (
        "*",
        [(1, Decimal("1.01")), (2, 0), (3, 4), (4, None), (5, Decimal("-1.01"))],
    ),
    "days_to_reopening": ("*", [(11, 1)]),
    "posting_weekdays": ("*", [(1, "Monday"), (2, "Tuesday"), (3, None)]),
    "blank_middle_names": (
        "claimant_id middle_name",
        [(10, ""), (11, " "), (12, None)],
    ),
    "escalated_claims": (
        "claim_id examiner_code",
        [(1, "bob"), (2, None), (3, "gone")],
    ),
    "nonzero_changes": ("reserve_id", [(1,), (2,), (3,), (4,)]),
    "claims_with_closing_date": (
        "claim_id closed_on",
        [(1, None), (2, None), (3, None)],
    ),
    "patients_repeated_on_claims": ("*", [(1, 5, 2), (None, None, 1)]),
    "unlisted_reserve_types": ("*", [(9, 1)]),
    "vetted_worksheets": (
        "reserving_tool_id accepted message",
        [
            (2, False, "Nothing to publish"),
            (4, False, "A worksheet needs a claim number"),
        ]
        + [(1, True, None), (3, True, None), (5, True, None)],
    ),
    "discarded_drafts": ("*", [(4, None)]),
}
SORTED_RECIPES = ("changes_by_amount", "largest_changes")
RECIPES = {
    name.removeprefix("recipes."): job
    for name, job in get_all_jobs().items()
    if "recipes." in name
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("recipes"), **TABLES)


@pytest.mark.parametrize("name", RECIPES)
def test_recipe_returns_expected_rows(spark, data_dir, name):
    columns, expected = EXPECTED[name]
    actual = rows(RECIPES[name](spark, data_dir).select(*columns.split()))
    assert (
        actual == expected
        if name in SORTED_RECIPES
        else collect_multiset(actual) == collect_multiset(expected)
    )
