"""Tests for claim reports on small inputs with hand-computed results. All names are fictional."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.claims import (
    assignments,
    balances,
    jobs,
    offices,
    reserves,
    review,
    worksheets,
)
from tallyhouse.operators.integrity import IntegrityError
from tests.support import at, collect_multiset, physical_plan, rows, table

SACRAMENTO, SAN_DIEGO, RENO = 1, 2, 3
INDEMNITY, FIRST_AID = 1, 2
MEDICAL = 1
TD = 2
PD = 3
EXPENSE = 5
CLINIC = 11
SURGERY = 12

CODES = [
    {"kind": "office", "code_id": SACRAMENTO, "description": "Sacramento"},
    {"kind": "office", "code_id": SAN_DIEGO, "description": "SAN DIEGO "},
    {"kind": "office", "code_id": RENO, "description": "Reno"},
    {"kind": "claimant_type", "code_id": INDEMNITY, "description": "Indemnity"},
    {"kind": "claimant_type", "code_id": FIRST_AID, "description": "first aid"},
    *({"kind": "claim_status", "code_id": status} for status in (1, 2, 3)),
    *({"kind": "reserve_type", "code_id": bucket} for bucket in range(1, 6)),
    {"kind": "reserve_type", "code_id": CLINIC, "parent_id": MEDICAL},
    {"kind": "reserve_type", "code_id": SURGERY, "parent_id": CLINIC},
]
CLAIM = {"claim_id": 1, "claim_number": "1-1", "examiner_code": "eve"}


def changes(spark, *entries):
    """Create reserve changes from (claimant, type, amount) tuples, one minute apart."""
    columns = "claimant_id", "reserve_type_id", "reserve_amount"
    records = (
        {"reserve_id": n, "entered_on": at(minutes=n), "entered_by": "eve"}
        | dict(zip(columns, entry))
        for n, entry in enumerate(entries)
    )
    return table(spark, "reserve", *records)


def claimants(spark, count=1, **overrides):
    common = {
        "claim_id": 1,
        "claimant_type_id": INDEMNITY,
        "claim_status_id": 1,
        **overrides,
    }
    return table(
        spark, "claimant", *({"claimant_id": n + 1, **common} for n in range(count))
    )


def staff(spark, office=SACRAMENTO, top_of_line="max"):
    return table(
        spark,
        "staff",
        {
            "user_name": "eve",
            "supervisor": "sue",
            "office_id": office,
            "reserve_limit": 50,
        },
        {"user_name": "sue", "supervisor": top_of_line},
        {"user_name": "max"},
    )


def create_assignment_log(spark, *entries):
    """Create the examiner assignment log for claim 1 from (minute, examiner) tuples."""
    common = {"pk": 1, "field_name": "EXAMINERCODE "}
    records = (
        {**common, "entry_date": at(minutes=m), "new_value": examiner}
        for m, examiner in entries
    )
    return table(spark, "claim_log", *records)


def reviewed(spark, reserve, claimant=None, users=None, **options):
    return review.build_reserve_review(
        reserve,
        claimants(spark) if claimant is None else claimant,
        table(spark, "claim", CLAIM),
        staff(spark) if users is None else users,
        table(spark, "claim_codes", *CODES),
        **options,
    ).collect()


@pytest.mark.parametrize(
    ("office", "amounts", "is_listed"),
    [
        (SACRAMENTO, {MEDICAL: 800, EXPENSE: 100}, False),
        (SACRAMENTO, {MEDICAL: 800, CLINIC: 0.01}, True),
        (SACRAMENTO, {MEDICAL: 800, SURGERY: 500}, False),
        (SACRAMENTO, {EXPENSE: 100.01}, True),
        (SACRAMENTO, {TD: 50, PD: -50}, False),
        (SACRAMENTO, {TD: 50, PD: -49}, True),
        (SAN_DIEGO, {MEDICAL: 20, EXPENSE: 30}, True),
        (SAN_DIEGO, {TD: 49.99}, False),
        (RENO, {MEDICAL: 9000}, False),
    ],
)
def test_review_rule_boundaries(spark, office, amounts, is_listed):
    reserve = changes(spark, *((1, *entry) for entry in amounts.items()))
    assert bool(reviewed(spark, reserve, users=staff(spark, office))) == is_listed


@pytest.mark.parametrize(
    ("status", "reason", "is_listed"),
    [(1, 3, True), (2, 1, True), (2, 3, False), (2, None, False), (3, 1, False)],
)
def test_first_aid_claimants_are_reviewed_while_open(spark, status, reason, is_listed):
    claimant = claimants(
        spark,
        claimant_type_id=FIRST_AID,
        claim_status_id=status,
        reopened_reason_id=reason,
    )
    assert bool(reviewed(spark, changes(spark, (1, MEDICAL, 1)), claimant)) == is_listed


def test_review_requires_complete_reporting_chain(spark):
    users = staff(spark, top_of_line=None)
    assert reviewed(spark, changes(spark, (1, TD, 1)), users=users) == []


@pytest.mark.parametrize(
    ("middle", "name"), [("B", "Doe, Jo B"), ("", "Doe, Jo"), (None, None)]
)
def test_review_aggregates_identical_claimants_and_repeats_row_per_claimant(
    spark, middle, name
):
    duplicate_claimants = claimants(
        spark, 2, last_name="Doe", first_name="Jo", middle_name=middle
    )
    reserve = changes(spark, (1, TD, 1), (2, TD, 2))
    actual = [
        (row.claimant_name, row.td, row.pd)
        for row in reviewed(spark, reserve, duplicate_claimants)
    ]
    assert actual == [(name, 3, None)] * 2


def test_review_policy_and_row_repetition_are_configurable(spark):
    strict_policy = review.ReviewPolicy(medical_threshold=Decimal(10))
    reserve = changes(spark, (1, MEDICAL, 11))
    duplicate_claimants = claimants(spark, 2)
    assert (
        len(
            reviewed(
                spark,
                reserve,
                duplicate_claimants,
                policy=strict_policy,
                repeat_per_claimant=False,
            )
        )
        == 1
    )


def test_user_counts_merge_office_name_variants_and_include_empty_offices(spark):
    codes = [*CODES, {"kind": "office", "code_id": 9, "description": "san diego"}]
    user_counts = offices.count_users_per_office(
        table(spark, "claim_codes", *codes), staff(spark, office=9)
    )
    assert rows(user_counts) == [("SAN DIEGO ", 1), ("Reno", 0), ("Sacramento", 0)]


def test_totals_are_per_claimant_and_statement_rejects_shared_claim_number(
    spark, tmp_path
):
    reserve = changes(spark, (1, TD, 10), (1, TD, -10), (2, TD, 5))
    inputs = reserve, claimants(spark, 2), table(spark, "claim", CLAIM)
    shares = reserves.compute_reserve_share(*inputs, claim_number="1-1")
    assert collect_multiset(
        shares.select("total_reserve_amount", "reserve_proportion")
    ) == collect_multiset([(0, None), (0, None), (5, 1.0)])
    assert rows(reserves.compute_reserve_share(*inputs, claim_number="2-1")) == []

    totals = reserves.store_statement_totals(*inputs, tmp_path)
    assert rows(reserves.build_reserve_statement(reserve, totals)) == []
    assert rows(totals.read_rejected().select("claim_number", "sql_state")) == [
        ("1-1", "21000")
    ]
    with pytest.raises(IntegrityError, match="Several claimants"):
        reserves.store_statement_totals(*inputs, tmp_path, strict=True)


def test_breach_is_reported_again_after_balance_drops_below_limit(spark):
    reserve = changes(spark, *((1, TD, amount) for amount in (49, 1, 5, None, -6, 1)))
    breaches = balances.find_limit_breaches(
        reserve, claimants(spark), table(spark, "claim", CLAIM), staff(spark)
    )
    assert collect_multiset(
        breaches.select("reserve_id", "balance")
    ) == collect_multiset([(1, 50), (5, 50)])


def test_duplicate_entries_reference_immediate_predecessor(spark):
    reserve = changes(
        spark, *((1, TD, amount) for amount in (7, 7, 7, 8, 7, None, None))
    )
    duplicates = balances.find_duplicate_entries(reserve).select(
        "reserve_id", "previous_reserve_id"
    )
    assert collect_multiset(duplicates) == collect_multiset([(1, 0), (2, 1)])
    assert rows(balances.find_duplicate_entries(reserve, within_seconds=59.999)) == []


def test_history_merges_consecutive_duplicates_and_keeps_unassigned_periods(spark):
    entries = create_assignment_log(
        spark, (3, "bob"), (0, None), (1, "amy"), (1, "bob"), (1, None), (4, None)
    )
    periods = [(None, at(), at(minutes=1)), ("bob", at(minutes=1), at(minutes=4))]
    history = assignments.build_examiner_history(entries).drop("claim_id")
    assert collect_multiset(history) == collect_multiset(
        [*periods, (None, at(minutes=4), None)]
    )


@pytest.mark.parametrize(
    ("entries", "expected"),
    [
        ([], ("eve", "no_entry")),
        ([(0, "amy"), (1, "eve")], ("eve", "same")),
        ([(0, "amy"), (0, "zed"), (1, "bob"), (1, "bob")], ("bob", "updated")),
        ([(1, None)], (None, "updated")),
        ([(1, "bob"), (1, None)], ("eve", "conflict")),
    ],
)
def test_sync_examiners_applies_latest_entry_unless_conflicting(
    spark, entries, expected
):
    synced = assignments.sync_examiners(
        table(spark, "claim", CLAIM), create_assignment_log(spark, *entries)
    )
    assert rows(synced.select("examiner_code", "outcome")) == [expected]


def test_snapshot_cutoff_is_end_of_day(spark):
    end_of_day = datetime(2018, 1, 1, 23, 59, 59, 999_999)
    worksheet_records = [
        {
            "reserving_tool_id": n,
            "claim_number": "1-1",
            "is_published": True,
            "entered_on": entered_on,
        }
        for n, entered_on in enumerate([end_of_day, datetime(2018, 1, 2)])
    ]
    inputs = table(spark, "claim", CLAIM), table(
        spark, "reserving_tool", *worksheet_records
    )
    snapshot = worksheets.as_of_snapshot(
        *inputs, create_assignment_log(spark, (720, "amy")), "1/1/2018"
    )
    assert rows(snapshot) == [(1, "1-1", end_of_day, None)]


def test_detail_rows_reconcile_with_per_user_counts(spark, sample_dir):
    detail_counts = jobs.office_changes(spark, sample_dir).groupBy("entered_by").count()
    counts = collect_multiset(jobs.changes_per_user(spark, sample_dir))
    assert counts and counts <= collect_multiset(detail_counts)


def test_statement_is_subset_of_reserve_shares(spark, sample_dir):
    statement = jobs.reserve_with_total(spark, sample_dir)
    assert collect_multiset(statement) < collect_multiset(
        jobs.reserve_share(spark, sample_dir).select(*statement.columns)
    )


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (jobs.users_per_office, "user_count", True),
        (jobs.current_examiner, "claim_id", False),
        (jobs.first_last_medical, "claim_number", False),
        (jobs.publish_span, "difference", True),
    ],
)
def test_report_sort_order(spark, sample_dir, job, column, descending):
    values = [row[column] for row in job(spark, sample_dir).collect()]
    assert values == sorted(
        values, key=lambda v: (v is not None, v), reverse=descending
    )


def test_review_scans_reserve_once_with_column_pruning(spark, sample_dir):
    plan = physical_plan(jobs.reserve_review(spark, sample_dir))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "reserve_amount" in line
    ]
    assert len(scans) == 1
    assert (
        "<claimant_id:bigint,reserve_type_id:bigint,reserve_amount:decimal(19,4)>"
        in scans[0]
    )
