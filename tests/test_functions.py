"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import dates, numbers, text
from tests.support import create_df, rows


def evaluate(spark, kind, expression, values):
    input_df = create_df(spark, f"value {kind}", *((value,) for value in values))
    return [result for (result,) in rows(input_df.select(expression))]


def test_matches_ignores_only_case_and_trailing_spaces(spark):
    values = ["SAN DIEGO  ", " San Diego", "San Diego\t", None]
    matched = evaluate(spark, "string", text.matches("value", "San Diego "), values)
    assert matched == [True, False, False, None]


def test_joined_returns_null_if_any_part_is_null(spark):
    names_df = create_df(
        spark, "a string, b string", ("x", "y"), ("x", ""), ("x", None)
    )
    assert rows(names_df.select(text.joined(", ", "a", "b"))) == [
        ("x, y",),
        ("x, ",),
        (None,),
    ]


def test_first_token_is_not_trimmed(spark):
    values = [" A ,B", "A", ",B", "", None]
    first_tokens = evaluate(spark, "string", text.first_token("value", ","), values)
    assert first_tokens == [" A ", "A", "", "", None]


def test_tokens_splits_on_literal_delimiters(spark):
    tokens = evaluate(
        spark, "string", text.tokens("value", [".", "|"]), [" a .|b\t|", "", None]
    )
    assert tokens == [["a", "b\t"], [], None]


@pytest.mark.parametrize(
    "value", ["2/1/2019", date(2019, 2, 1), datetime(2019, 2, 1, 23)]
)
def test_as_date_accepts_month_first_strings_dates_and_datetimes(value):
    assert dates.as_date(value) == date(2019, 2, 1)


@pytest.mark.parametrize("value", ["2/30/2019", "2019-02-01", "13/1/2019", "", None])
def test_as_date_rejects_invalid_input(value):
    with pytest.raises(ValueError, match="month/day/year"):
        dates.as_date(value)


def test_calendar_diffs_count_boundaries_not_elapsed_time(spark):
    year_boundary = datetime(2018, 12, 31, 23, 59), datetime(2019, 1, 1, 0, 1)
    interval_df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", year_boundary)
    diffs_df = interval_df.select(
        dates.calendar_days_between("a", "b"), dates.calendar_months_between("a", "b")
    )
    assert rows(diffs_df) == [(1, 1)]


def test_late_sunday_does_not_roll_over_to_next_day_week_or_month(spark):
    sunday_df = create_df(spark, "t timestamp_ntz", (datetime(2019, 3, 31, 23, 30),))
    result_df = sunday_df.select(
        dates.weekday_name("t"), dates.week_start("t"), dates.month_start("t")
    )
    assert rows(result_df) == [("Sunday", date(2019, 3, 25), date(2019, 3, 1))]


def test_arithmetic_handles_nulls_and_zeros(spark):
    operands_df = create_df(
        spark, "a int, b int", (1, 4), (1, 0), (None, 2), (None, None)
    )
    a, b = col("a"), col("b")
    result_df = operands_df.select(
        numbers.safe_divide(a, b),
        numbers.add_ignoring_nulls(a, b),
        numbers.zero_if_null(a),
    )
    assert rows(result_df) == [
        (0.25, 5, 1),
        (None, 1, 1),
        (None, 2, 0),
        (None, None, 0),
    ]


def test_to_microseconds_uses_wall_clock_time_across_dst_gap(spark):
    timestamps = [
        datetime.min,
        datetime(2018, 3, 11, 2, 30),
        datetime(2018, 3, 11, 3),
        datetime.max,
    ]
    expected = [(ts - datetime(1970, 1, 1)) // datetime.resolution for ts in timestamps]
    assert (
        evaluate(spark, "timestamp_ntz", dates.to_microseconds("value"), timestamps)
        == expected
    )
