"""Tests for priority-ordered seat allocation and duplicate form detection."""

import random
from collections import Counter

from tallyhouse.admissions.resubmissions import find_resubmitted_forms
from tallyhouse.admissions.seats import allocate_seats
from tests.support import at, collect_multiset, records, rows, table

FORM_COLUMNS = (
    "student_id overall_score submitted_at school_preferences school_assigned"
)


def forms(spark, *entries, others=()):
    return table(
        spark,
        "school_results",
        *records(FORM_COLUMNS, *entries, school_year="y"),
        *others,
    )


def test_allocates_seats_by_score_then_submission_time_then_id(spark):
    other_year = records(FORM_COLUMNS, (9, 100, at(), "ash", "oak"), school_year="Y")
    forms_df = forms(
        spark,
        (1, None, at(), "ash,elm,oak", " Ash "),
        (2, -(2**31), at(), "none/elm\t/ OAK", "ELM"),
        (3, 99, at(days=1), "ash, ,ash/Elm", "none"),
        (4, 99, at(days=1), "elm", "oak"),
        (5, 99, at(), ",ash", "ash,elm"),
        (6, 100, None, "ash", "ash"),
        (7, 100, at(), None, None),
        others=other_year,
    )
    assigned = [(2, "y", "oak", 3), (3, "y", "elm", 3), (5, "y", "ash", 1)]
    unassigned = [(student_id, "y", None, None) for student_id in (1, 4, 7)]
    assert collect_multiset(allocate_seats(forms_df)) == collect_multiset(
        [*assigned, *unassigned, (9, "Y", None, None)]
    )


def test_partitioned_allocation_matches_sequential_allocation(spark, as_if_huge):
    rng = random.Random(3)
    preference_lists = [",".join(["a", *rng.sample("bcdef", 3)]) for _ in range(150)]
    entries = [
        (student_id, rng.randrange(3), at(), preferences, rng.choice("aabcdez"))
        for student_id, preferences in enumerate(preference_lists)
    ]
    open_seats = Counter(entry[4] for entry in entries)
    expected = []
    for student_id, _, _, preferences, _ in sorted(
        entries, key=lambda entry: (-entry[1], entry[0])
    ):
        available_choices = (
            (name, rank)
            for rank, name in enumerate(preferences.split(","), 1)
            if open_seats[name] > 0
        )
        school, rank = next(available_choices, (None, None))
        open_seats[school] -= 1
        expected.append((student_id, "y", school, rank))
    assert collect_multiset(allocate_seats(forms(spark, *entries))) == collect_multiset(
        expected
    )


def test_empty_input_returns_no_allocations_or_resubmissions(spark):
    assert (
        rows(allocate_seats(forms(spark)))
        == rows(find_resubmitted_forms(forms(spark)))
        == []
    )


def test_resubmissions_require_exact_null_safe_match(spark, as_if_huge):
    forms_df = forms(
        spark,
        *((student_id, None, at(), "ash", None) for student_id in (3, 1, 2)),
        (4, None, at(), "Ash", None),
        (5, None, at(), "ash", ""),
        (6, None, at(seconds=1), "ash", None),
        *((student_id, 99, None, "ash", "ash") for student_id in (7, 8)),
    )
    duplicates_df = find_resubmitted_forms(forms_df)
    assert collect_multiset(duplicates_df) == collect_multiset(
        [(2, 1, "y", at(), 3), (3, 1, "y", at(), 3)]
    )
    assert (
        rows(find_resubmitted_forms(forms_df.where("student_id NOT IN (2, 3)"))) == []
    )
