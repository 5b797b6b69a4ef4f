"""Tests for rating reports against small, hand-computed cases. All names are fictional."""

from decimal import Decimal

import pytest

from tallyhouse.ratings import jobs, reports, similarity
from tests.support import at, collect_multiset, plans_of_writes, rows, table


def reviews(spark, *review_rows):
    """Build review events from (user, series, rating) tuples, duplicated to simulate redelivery."""
    columns = "user_id", "series_id", "rating"
    records = [
        {
            "event_id": event_id,
            "kind": "review",
            "created_at": at(),
            **dict(zip(columns, row)),
        }
        for event_id, row in enumerate(review_rows)
    ]
    return table(spark, "activity", *records, *records)


def series(spark, *titles):
    return table(
        spark, "series", *({"id": i, "title": title} for i, title in enumerate(titles))
    )


def test_unreviewed_series_returns_one_row_per_missing_rating(spark):
    activity_df = reviews(spark, (1, 0, 5), (1, 1, 5), (1, 1, None), (2, 1, None))
    unreviewed_df = reports.unreviewed_series(
        series(spark, "Rated", "Mixed", "Unseen"), activity_df
    )
    assert collect_multiset(unreviewed_df) == collect_multiset(
        [("Mixed",), ("Mixed",), ("Unseen",)]
    )


def test_genre_average_rounds_half_up(spark):
    activity_df = reviews(spark, *[(1, 0, 1.0)] * 19, (1, 0, 1.1))
    assert rows(reports.genre_average(series(spark, "A"), activity_df)) == [
        (None, Decimal("1.01"))
    ]


def test_title_average_weights_reviews_equally_across_series_with_same_title(spark):
    activity_df = reviews(spark, (1, 0, 2), (2, 0, 2), (1, 1, 8))
    assert rows(reports.title_average(series(spark, "A", "A"), activity_df)) == [
        ("A", 4.0)
    ]


def test_reviewer_stats_marks_user_with_null_rating_as_active(spark):
    first_names = ["Kim", "Kim", "Lee", "Max"]
    accounts_df = table(
        spark,
        "accounts",
        *({"id": i, "first_name": name} for i, name in enumerate(first_names))
    )
    stats_df = reports.reviewer_stats(
        accounts_df, reviews(spark, (0, 1, 3), (1, None, 6), (2, 1, None))
    )
    assert rows(stats_df.drop("last_name")) == [
        ("Kim", 2, 6, 3, Decimal("4.5"), "active"),
        ("Lee", 0, 0, 0, 0, "active"),
        ("Max", 0, 0, 0, 0, "inactive"),
    ]


@pytest.mark.parametrize(
    ("ratings", "correlation"),
    [((9.3, 9.2, 9.1), -1.0), ((7.7, 1.1, 7.7), 0.0), ((3.3, 3.3, 3.3), None)],
)
def test_correlations_use_latest_ratings_and_are_exact(spark, ratings, correlation):
    series_a_reviews = [
        (user_id, 0, rating) for user_id, rating in enumerate((1.1, 1.2, 1.3))
    ]
    series_b_reviews = [(user_id, 1, rating) for user_id, rating in enumerate(ratings)]
    activity_df = reviews(
        spark, (0, 1, 5.0), *series_a_reviews, *series_b_reviews, (0, 1, None)
    )
    assert rows(similarity.similar_series(activity_df, min_reviewers=3)) == [
        (0, 1, 3, correlation)
    ]


def test_similar_series_scans_activity_once(spark, hostile_dir):
    plans = []
    with plans_of_writes(plans.append):
        jobs.similar_series(spark, hostile_dir)
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("kind#" in scan for scan in scans) == 1


def test_similar_series_ignores_reviews_with_null_user_series_or_rating(spark):
    valid_rows = [
        (user_id, series_id, user_id + series_id)
        for user_id in (1, 2)
        for series_id in (0, 1)
    ]
    edge_case_rows = [
        (None, 0, 9),
        (None, 1, 1),
        (1, None, 5),
        (2, None, 6),
        (3, 0, 4),
        (3, 1, None),
    ]
    assert rows(
        similarity.similar_series(reviews(spark, *valid_rows, *edge_case_rows), 2)
    ) == [(0, 1, 2, 1.0)]
    assert rows(similarity.similar_series(reviews(spark, *edge_case_rows), 1)) == []
    assert rows(similarity.similar_series(reviews(spark))) == []


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (jobs.by_title, "title", False),
        (jobs.detail, "title", False),
        (jobs.title_average, "avg_rating", False),
        (jobs.genre_average, "avg_rating", True),
        (jobs.reviewer_stats, "avg_rating", True),
    ],
)
def test_reports_have_expected_sort_order(spark, sample_dir, job, column, descending):
    values = [row[column] for row in job(spark, sample_dir).collect()]
    assert values == sorted(
        values, key=lambda v: (v is not None, v), reverse=descending
    )
