"""End-to-end job tests on small synthetic datasets with hand-computed results: ties, nulls and cycles."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.claims import jobs as claims
from tallyhouse.quality import jobs as quality
from tallyhouse.ratings import jobs as ratings
from tallyhouse.recipes import windows
from tallyhouse.social import jobs as social
from tests.support import at, collect_multiset, records, rows, write_tables

# Buckets 1 and 2, a child of bucket 1, and a grandchild, which has no bucket.
RESERVE_TYPES = records(
    "code_id parent_id", (1, None), (2, None), (11, 1), (21, 11), kind="reserve_type"
)
RESERVE_CHANGE_COLUMNS = "claimant_id reserve_type_id reserve_amount"
WORKSHEET_COLUMNS = "reserving_tool_id claim_number entered_on medical_amount"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *job_args, **tables):
        return job(spark, write_tables(tmp_path, **tables), *job_args)

    return run_job


def make_claimant_per_claim(*claim_ids):
    return records(
        "claimant_id claim_id", *((claim_id, claim_id) for claim_id in claim_ids)
    )


def test_office_subtotals_count_distinct_claims_and_separate_null_office_from_grand_total(
    run,
):
    result = run(
        claims.office_subtotals,
        claim_codes=RESERVE_TYPES,
        staff=records("user_name office_id", ("amy", 7), ("bob", None)),
        claim=records("claim_id examiner_code", (1, "amy"), (2, "bob"), (3, "AMY")),
        claimant=make_claimant_per_claim(1, 2, 3),
        reserve=records(
            RESERVE_CHANGE_COLUMNS,
            (1, 1, 10),
            (1, 11, 5),
            (1, 2, 1),
            (1, 21, 99),
            (2, 1, None),
            (3, 1, 9),
        ),
    )
    by_bucket = [
        ("bucket", 7, 1, 15, 2, 1),
        ("bucket", 7, 2, 1, 1, 1),
        ("bucket", None, 1, None, 1, 1),
    ]
    by_office = [("office", 7, None, 16, 3, 1), ("office", None, None, None, 1, 1)]
    assert collect_multiset(result) == collect_multiset(
        [*by_bucket, *by_office, ("all", None, None, 16, 4, 2)]
    )


def test_largest_per_office_breaks_ties_by_id_and_excludes_null_amounts(run):
    claim_rows = [
        (1, "A", "amy"),
        (2, None, "amy"),
        (3, "C", "amy"),
        (4, "D", "cat"),
        (5, "E", "bob"),
    ]
    result = run(
        claims.largest_per_office,
        2,
        staff=records("user_name office_id", ("amy", 7), ("bob", None), ("cat", 8)),
        claim=records("claim_id claim_number examiner_code", *claim_rows),
        claimant=make_claimant_per_claim(1, 2, 3, 4, 5),
        reserve=records(
            RESERVE_CHANGE_COLUMNS,
            (1, 1, 5),
            (2, 1, 4),
            (2, 1, 4),
            (3, 1, 5),
            (4, 1, None),
            (5, 1, 99),
        ),
    )
    assert collect_multiset(result) == collect_multiset(
        [(7, 1, 2, None, 8), (7, 2, 1, "A", 5)]
    )


def test_caseload_requires_complete_reporting_line_and_allows_self_supervision(run):
    statuses = [(1, None), (2, 1), (2, 3), (2, None), (3, 1)]
    result = run(
        claims.caseload_by_chain,
        staff=records(
            "user_name supervisor",
            ("top", "top"),
            ("amy", "top"),
            ("a", "b"),
            ("b", "x"),
        ),
        claim=records("claim_id examiner_code", (1, "amy"), (2, "amy"), (3, "a")),
        claimant=records("claim_status_id reopened_reason_id", *statuses, claim_id=1),
    )
    assert collect_multiset(result) == collect_multiset(
        [("top", "top", "top", 0, 0), ("amy", "top", "top", 2, 2)]
    )


def test_org_rollup_gives_reporting_cycle_members_the_same_totals(run):
    result = run(
        claims.org_rollup,
        staff=records(
            "user_name supervisor", ("a", "b"), ("b", "a"), ("c", "a"), ("d", "d")
        ),
        claim=records(
            "claim_id examiner_code", (1, "c"), (2, "b"), (3, "b"), (4, "gone")
        ),
        claimant=make_claimant_per_claim(1, 2, 4),
        reserve=records(
            RESERVE_CHANGE_COLUMNS, (1, 1, 10), (2, 1, 3), (2, 1, None), (4, 1, 99)
        ),
    )
    assert collect_multiset(result) == collect_multiset(
        [("a", 3, 3, 13), ("b", 3, 3, 13), ("c", 1, 1, 10), ("d", 1, 0, 0)]
    )


def test_bucket_pivot_keeps_null_claimant_and_drops_changes_without_bucket(run):
    changes = [
        (1, 1, 4),
        (1, 11, -4),
        (1, 2, None),
        (None, 2, 3),
        (None, 2, 3),
        (2, 21, 9),
        (2, 8, 9),
    ]
    result = run(
        claims.bucket_pivot,
        claim_codes=RESERVE_TYPES,
        reserve=records(RESERVE_CHANGE_COLUMNS, *changes),
    )
    assert collect_multiset(result) == collect_multiset(
        [(1, 0, None, None, None, None), (None, None, 6, None, None, None)]
    )


def test_development_years_are_calendar_years_and_may_be_negative(run):
    changes = [(5, at(days=-1)), (7, at()), (None, datetime(2020, 1, 1)), (99, None)]
    result = run(
        claims.development_triangle,
        claim_codes=RESERVE_TYPES,
        claim=records("claim_id opened_on", (1, datetime(2018, 12, 31))),
        claimant=make_claimant_per_claim(1),
        reserve=records(
            "reserve_amount entered_on", *changes, claimant_id=1, reserve_type_id=11
        ),
    )
    assert collect_multiset(result) == collect_multiset(
        [(1, 2018, -1, 5, 5), (1, 2018, 0, 7, 12), (1, 2018, 2, 0, 12)]
    )


def test_reserve_types_in_or_under_a_cycle_have_no_root(run):
    hierarchy = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5)]
    result = run(
        claims.reserve_type_rollup,
        claim_codes=records("code_id parent_id", *hierarchy, kind="reserve_type"),
        reserve=records(
            RESERVE_CHANGE_COLUMNS,
            (1, 1, 1),
            (1, 3, 10),
            (1, 4, None),
            (1, 6, 2),
            (1, 7, 5),
            (1, 99, 9),
        ),
    )
    rooted = [(1, 1, 0, 1, 11), (2, 1, 1, 0, 10), (3, 1, 2, 10, 10), (4, 4, 0, 0, 0)]
    cyclic = [(5, None, None, 0, 7), (6, None, None, 2, 7), (7, None, None, 5, 5)]
    assert collect_multiset(result) == collect_multiset(rooted + cyclic)


def test_running_balance_orders_by_entry_time_then_id(run):
    backdated_ts = at(days=-1)
    columns = "reserve_id claimant_id entered_on reserve_amount"
    entries = [
        (2, 1, at(), None),
        (1, 1, at(), -9),
        (3, 1, backdated_ts, 4),
        (4, 1, None, 1),
        (5, None, at(), 1),
    ]
    result = run(claims.running_balance, reserve=records(columns, *entries))
    assert collect_multiset(result) == collect_multiset(
        [(3, 1, backdated_ts, 4), (1, 1, at(), -5), (2, 1, at(), -5)]
    )


def test_changes_use_examiner_as_of_entry_time_and_break_ties_by_max_examiner(run):
    assignments = [
        ("amy", at()),
        ("bob", at()),
        ("bob", at()),
        (None, at()),
        (None, at(days=2)),
    ]
    changes = [(1, at(seconds=-1)), (2, at()), (3, at(days=3)), (4, None)]
    result = run(
        claims.changes_by_assigned_examiner,
        claim_log=records(
            "new_value entry_date", *assignments, pk=1, field_name="examinercode "
        ),
        claimant=make_claimant_per_claim(1),
        reserve=records(
            "reserve_id entered_on", *changes, claimant_id=1, entered_by="bob"
        ),
    )
    unassigned = [(reserve_id, 1, None, False) for reserve_id in (1, 3, 4)]
    assert collect_multiset(result) == collect_multiset(
        [(2, 1, "bob", True), *unassigned]
    )


def test_log_distinct_deduplicates_nulls_and_keeps_case_and_whitespace_variants(run):
    entries = [(1, "Venue"), (1, "venue"), (1, "Venue "), (None, None)]
    result = run(
        claims.log_distinct, claim_log=records("pk field_name", *entries, *entries)
    )
    assert collect_multiset(result) == collect_multiset(
        [(*entry, None, None) for entry in entries]
    )


def test_publish_timeline_breaks_ties_by_id_and_propagates_nulls_to_deltas(run):
    next_day = at(days=1)
    published = [
        (2, "A", at(), 15),
        (1, "A", at(), 10),
        (3, "A", next_day, None),
        (4, "A", next_day, 7),
    ]
    drafts = records(WORKSHEET_COLUMNS, (9, "A", at(days=9), 1), is_published=False)
    worksheets = (
        records(WORKSHEET_COLUMNS, *published, (5, "A", None, 1), is_published=True)
        + drafts
    )
    deltas = [(1, at(), None), (2, at(), 5), (3, next_day, None), (4, next_day, None)]
    expected = [
        (worksheet_id, "A", entered_on, at(), next_day, delta)
        for worksheet_id, entered_on, delta in deltas
    ]
    assert collect_multiset(
        run(claims.publish_timeline, reserving_tool=worksheets)
    ) == collect_multiset(expected)


def test_reconciliation_keeps_unmatched_claim_numbers_from_both_sides(run):
    published = [
        (1, "A", at(), 50),
        (2, "A", at(), 30),
        (3, "P", at(), 8),
        (4, "N", at(), None),
    ]
    result = run(
        claims.publish_reconciliation,
        claim_codes=RESERVE_TYPES,
        reserving_tool=records(WORKSHEET_COLUMNS, *published, is_published=True),
        claim=records("claim_id claim_number", (1, "A"), (2, "A"), (3, "B"), (4, None)),
        claimant=make_claimant_per_claim(1, 2, 3, 4),
        reserve=records(
            RESERVE_CHANGE_COLUMNS,
            (1, 1, 10),
            (2, 11, 5),
            (2, 2, 99),
            (3, 1, 6),
            (4, 1, 9),
        ),
    )
    unmatched = [("P", 8, None, 8), ("B", None, 6, -6), ("N", None, None, 0)]
    assert collect_multiset(result) == collect_multiset([("A", 30, 15, 15), *unmatched])


def test_largest_publishes_filters_overlong_claim_numbers_after_limit(run):
    common_fields = {
        "td_amount": 1,
        "pd_amount": 1,
        "expense_amount": 1,
        "is_published": True,
    }
    medical_rows = [
        (1, "9" * 31, 90),
        (2, "A", None),
        (5, "C", 7),
        (4, "B", 7),
        (3, None, 7),
    ]
    worksheets = records(
        "reserving_tool_id claim_number medical_amount", *medical_rows, **common_fields
    )
    result = run(claims.largest_publishes, None, 3, reserving_tool=worksheets)
    assert collect_multiset(result) == collect_multiset(
        [(3, None, None, 10.0), (4, "B", None, 10.0)]
    )


def test_top_per_genre_requires_ten_ratings_and_breaks_ties_by_lowest_id(run):
    ratings_by_series = {1: [8] * 10, 2: [7, 9] * 5, 3: [9.9] * 9 + [None], 4: [2] * 10}
    reviews = [
        (10 * series_id + i, series_id, rating)
        for series_id in ratings_by_series
        for i, rating in enumerate(ratings_by_series[series_id])
    ]
    result = run(
        ratings.top_per_genre,
        series=records(
            "id genre", (1, "drama"), (2, "drama"), (3, "drama"), (4, None), title="T"
        ),
        activity=records(
            "event_id series_id rating", *reviews * 2, kind="review", user_id=1
        ),
    )
    dramas = [("drama", 1, 1, "T", 10, 8.0), ("drama", 2, 2, "T", 10, 8.0)]
    assert collect_multiset(result) == collect_multiset(
        [*dramas, (None, 1, 4, "T", 10, 2.0)]
    )


def test_reviews_are_deduplicated_by_event_id_not_content(run):
    reviews = [(1, 1, 8), (1, 1, 8), (2, 1, 8), (3, 1, None), (4, 99, 5)]
    result = run(
        ratings.by_reviewer,
        accounts=records(
            "id first_name last_name", (1, "Ann", None), (2, "Idle", "One")
        ),
        activity=records("event_id user_id rating", *reviews, kind="review"),
    )
    assert collect_multiset(result) == collect_multiset(
        [("Ann", None, 8), ("Ann", None, 8), ("Ann", None, None)]
    )


def test_two_reviews_tied_for_first_and_last_give_four_rows(run):
    tied_reviews = records(
        "event_id", (1,), (2,), kind="review", user_id=1, rating=7.5, created_at=at()
    )
    result = run(windows.first_and_last_ratings, activity=tied_reviews)
    assert rows(result) == [(1, at(), Decimal("7.5"), at(), Decimal("7.5"))] * 4


def test_retention_counts_calendar_months_and_ignores_activity_before_signup_month(run):
    cohort_month = date(2018, 1, 1)
    events = [(1, at(days=-1)), (1, at(days=31)), (1, at(days=32))]
    result = run(
        social.signup_retention,
        accounts=records("id created_at", (1, at(days=30)), (2, at()), (3, None)),
        activity=records("user_id created_at", *events, (3, at())),
        photos=records("user_id created_at", (1, at()), (2, at()), (2, None)),
    )
    assert collect_multiset(result) == collect_multiset(
        [(cohort_month, 0, 2, 2, 1.0), (cohort_month, 1, 1, 2, 0.5)]
    )


def test_engagement_counts_distinct_likes_and_active_follows(run):
    follows = [
        (1, "follow", 1, 2),
        (2, "follow", 2, 1),
        (3, "follow", 1, 1),
        (4, "follow", 9, 1),
    ]
    follow_then_unfollow = [(5, "follow", 1, 3), (6, "unfollow", 1, 3)]
    events = records(
        "event_id kind user_id followee_id",
        *follows,
        *follow_then_unfollow,
        created_at=at()
    )
    likes = records(
        "user_id photo_id", (1, 5), (1, 5), (9, 5), (2, 77), (2, None), kind="like"
    )
    result = run(
        social.engagement,
        accounts=records("id", (1,), (2,), (3,)),
        photos=records("id user_id", (5, 1), (6, 1)),
        activity=events + likes,
    )
    assert collect_multiset(result) == collect_multiset(
        [(1, 2, 1, 2, 2, 1, 1), (2, 0, 0, 0, 1, 1, 1), (3, 0, 0, 0, 0, 0, 0)]
    )


def test_tag_pairs_deduplicate_tags_and_compute_lift_over_tagged_photos(run):
    tag_lists = [
        ["b", "B", "b"],
        ["B", "b", None],
        ["B", "b", "c"],
        ["b", "c"],
        ["d"],
        [None],
        [],
        None,
    ]
    result = run(social.tag_pairs, photos=records("id tags", *enumerate(tag_lists)))
    assert rows(result) == [("B", "b", 3, 3 * 5 / (3 * 4))]


def test_users_without_photos_ignores_photos_with_null_or_unknown_owner(run):
    result = run(
        social.users_without_photos,
        accounts=records("id username", (1, "twin"), (2, "twin"), (3, None)),
        photos=records("id user_id", (1, 1), (2, None), (3, 99)),
    )
    assert collect_multiset(result) == collect_multiset([(2, "twin"), (3, None)])


def test_liked_every_photo_ignores_duplicate_likes_and_unknown_photos(run):
    likes = [
        (1, 1),
        (1, 2),
        (1, 2),
        (1, 9),
        (2, 1),
        (2, 1),
        (3, 1),
        (3, 9),
        (4, 1),
        (4, 2),
    ]
    result = run(
        social.liked_every_photo,
        accounts=records("id username", (1, None), (2, "twice"), (3, "stray")),
        photos=records("id", (1,), (2,)),
        activity=records("user_id photo_id", *likes, kind="like"),
    )
    assert rows(result) == [(None, 1, 2)]


def test_signup_weekdays_use_wall_clock_time_and_group_null_timestamps(run):
    signup_times = [
        at(hours=-12),
        at(),
        at(hours=11, minutes=59),
        None,
        None,
        at(hours=12),
    ]
    result = run(
        social.signup_weekdays,
        accounts=records("id created_at", *enumerate(signup_times)),
    )
    assert rows(result) == [("Monday", 3), (None, 2), ("Tuesday", 1)]


def test_primary_key_check_reports_duplicate_and_null_keys(run):
    likes = [(1, 7, 8), (1, 7, 8), (2, 7, None), (3, 9, None)]
    result = run(
        quality.primary_keys,
        claimant=make_claimant_per_claim(1, 2),
        claim=records("claim_number", ("A",), ("A",), ("a",)),
        accounts=records("username", (None,)),
        activity=records("event_id user_id photo_id", *likes, kind="like"),
    )
    duplicates = [
        ("claim.claim_number", "A", 2),
        ("activity.event_id", "1", 2),
        ("likes", "7:8", 2),
    ]
    assert collect_multiset(result) == collect_multiset(
        [*duplicates, ("accounts.username", None, 1), ("likes", None, 2)]
    )


def test_foreign_key_check_matches_only_against_referenced_table(run):
    result = run(
        quality.foreign_keys,
        accounts=records("id", (1,)),
        staff=records("user_name", ("amy",)),
        claim=records(
            "claim_id claim_number examiner_code", (2, "A", "Amy"), (3, "A", None)
        ),
        reserving_tool=records("claim_number", ("A",), ("2",), (None,)),
        activity=records(
            "user_id followee_id photo_id", (1, 2, 1), (1, 2, None), (2, None, None)
        ),
    )
    string_key_orphans = [
        ("claim.examiner_code", "Amy", 1),
        ("reserving_tool.claim_number", "2", 1),
    ]
    account_key_orphans = [
        ("activity.user_id", "2", 1),
        ("activity.followee_id", "2", 2),
    ]
    assert collect_multiset(result) == collect_multiset(
        [*string_key_orphans, *account_key_orphans, ("activity.photo_id", "1", 1)]
    )
