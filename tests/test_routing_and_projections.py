"""Hand-calculated cases for approval routing, time to close and projections. Names are fictional."""

from datetime import datetime

import pytest

from tallyhouse.claims import jobs
from tallyhouse.claims.projections import project_ultimate_reserves
from tests.support import collect_multiset, create_df, records, rows, write_tables

TRIANGLE_SCHEMA = (
    "bucket int, opened_year int, development_year int, change_amount decimal(29,4)"
)


def test_routes_claim_to_nearest_supervisor_with_limit_above_total(spark, tmp_path):
    staff = records(
        "user_name supervisor reserve_limit",
        ("ann", "bob", 100),
        ("bob", "cat", 500),
        ("cat", "dan", None),
        ("dan", "eve", 200),
        ("eve", "gone", 900),
        ("ring1", "ring2", 100),
        ("ring2", "ring1", 300),
        ("self", "self", 100),
    )
    cases = [
        ("ann", 99.9999, "within the limit"),
        ("ann", 100, ("bob", 1)),
        ("ann", 500, ("eve", 4)),
        ("ann", 900, (None, None)),
        ("cat", 9_000, "no limit"),
        ("Ann", 9_000, "unknown examiner"),
        ("ann", None, "no amount"),
        ("ring1", 299, ("ring2", 1)),
        ("ring2", 300, (None, None)),
        ("self", 100, (None, None)),
    ]
    claim_ids = range(len(cases))
    non_open_claimants = [(20, 1, 3, None), (21, 1, 2, 3), (22, 1, 2, None)]
    claimants = [(n, n, 1, None) for n in claim_ids] + non_open_claimants
    reserves = [(n, n, cases[n][1]) for n in claim_ids] + [
        (n, n, 7_000) for n in (20, 21, 22)
    ]
    data_dir = write_tables(
        tmp_path,
        staff=staff,
        claim=records("claim_id examiner_code", *((n, cases[n][0]) for n in claim_ids)),
        claimant=records(
            "claimant_id claim_id claim_status_id reopened_reason_id", *claimants
        ),
        reserve=records("reserve_id claimant_id reserve_amount", *reserves),
    )
    expected = [
        (n, None, *case[:2], *case[2])
        for n, case in enumerate(cases)
        if len(case[2]) == 2
    ]
    assert collect_multiset(jobs.approval_routing(spark, data_dir)) == collect_multiset(
        expected
    )


def test_open_claims_remain_at_risk_until_censored(spark, tmp_path):
    def december(day, hour=12):
        return datetime(2019, 12, day, hour)

    assigned_rows = [
        (1, december(1, 23)),
        (2, december(1)),
        (3, december(29)),
        (4, december(20)),
    ]
    unassigned_rows = [(5, december(31, 23)), (6, None), (7, datetime(2020, 1, 1))]
    claim_log = records(
        "pk field_name new_value entry_date",
        (1, "claimstatusid ", "3", december(1, 0)),
        (2, "ClaimStatusID", "3", datetime(2019, 11, 30)),
        *[(2, "ClaimStatusID", "4", december(6))] * 2,
        (2, "ClaimStatusID", "3", december(9)),
        (3, "ClaimStatusID", "3 ", december(30)),
        (3, "Venue", "3", december(30)),
        (4, "ClaimStatusID", "3", datetime(2020, 1, 1)),
    )
    assigned_claims = records("claim_id opened_on", *assigned_rows, examiner_code="ann")
    data_dir = write_tables(
        tmp_path,
        claim=assigned_claims + records("claim_id opened_on", *unassigned_rows),
        claim_log=claim_log,
        staff=records("user_name office_id", ("ann", 7)),
    )
    assert rows(
        jobs.time_to_close(spark, data_dir).orderBy("office_id", "days_open")
    ) == [
        (None, 0, 1, 0, 1, 1.0),
        (7, 0, 4, 1, 0, 0.75),
        (7, 2, 3, 0, 1, 0.75),
        (7, 5, 2, 1, 0, 0.375),
        (7, 11, 1, 0, 1, 0.375),
    ]


def test_projects_recent_years_with_prior_year_development_factors(spark):
    # Cumulative totals by development year are 100, 200, 200, 220 for 2016 and 300, 400 for 2018,
    # giving development factors of 1.5, 1 and 1.1.
    oldest_cells = [
        (1, 2016, -1, 40),
        (1, 2016, 0, 60),
        (1, 2016, 1, 100),
        (1, 2016, 3, 20),
    ]
    recent_cells = [(1, 2018, 0, 300), (1, 2018, 1, 100), (1, 2019, 0, -10)]
    future_cells = [(1, 2019, 1, 999), (1, 2020, -1, 999), (1, 2017, 3, 999)]
    projected_df = project_ultimate_reserves(
        create_df(spark, TRIANGLE_SCHEMA, *oldest_cells, *recent_cells, *future_cells),
        2019,
    )
    assert [list(map(float, row[1:])) for row in sorted(rows(projected_df))] == [
        [2016, 220, 1, 220, 0],
        pytest.approx([2018, 400, 1.1, 440, 40]),
        pytest.approx([2019, -10, 1.65, -16.5, -6.5]),
    ]


def test_development_factor_defaults_to_one_when_denominator_is_zero(spark):
    cells = [
        (2, 2018, 1, 50),
        (2, 2019, 0, 8),
        (3, 2018, 0, 5),
        (3, 2018, 1, -5),
        (3, 2019, 0, 8),
    ]
    projected_df = project_ultimate_reserves(
        create_df(spark, TRIANGLE_SCHEMA, *cells), 2019
    )
    assert collect_multiset(
        projected_df.where("opened_year = 2019")
    ) == collect_multiset([(2, 2019, 8, 1, 8, 0), (3, 2019, 8, 0, 0, -8)])
