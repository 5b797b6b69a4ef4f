"""Tests that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tallyhouse.claims import jobs as claims
from tallyhouse.claims.estimates import estimate_amount_quantiles
from tallyhouse.claims.terms import with_reserve_bucket
from tallyhouse.social import jobs as social
from tallyhouse.sources.tables import read_table, read_tables
from tests.support import rows, table


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    changes = with_reserve_bucket(
        **read_tables(spark, data_dir, "reserve", "claim_codes")
    )
    amounts = defaultdict(list)
    for bucket, amount in sorted(
        rows(changes.select("bucket", "reserve_amount").dropna())
    ):
        amounts[bucket].append(amount)

    actual = rows(claims.amount_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {b: len(a) for b, a in amounts.items()}
    for bucket, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts[bucket], estimate) + 1
            max_rank = bisect_right(amounts[bucket], estimate)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision(spark):
    max_amount = Decimal("999999999999999.9999")
    changes = (
        {"reserve_type_id": 1, "reserve_amount": amount}
        for amount in (1, 2, max_amount)
    )
    claim_codes = table(spark, "claim_codes", {"kind": "reserve_type", "code_id": 1})
    quantiles = estimate_amount_quantiles(
        table(spark, "reserve", *changes), claim_codes
    )
    assert rows(quantiles) == [(1, 3, 2, max_amount, max_amount)]


def test_counts_distinct_claimants_per_period(spark, data_dir):
    changes = (
        read_table(spark, data_dir, "reserve")
        .select("claimant_id", "entered_on")
        .dropna()
    )
    counts_by_period = defaultdict(Counter)
    for claimant_id, entered_on in rows(changes):
        for period in (f"{entered_on:%Y-%m}", f"{entered_on:%Y}", "all"):
            counts_by_period[period][claimant_id] += 1

    assert {
        row[0]: row[1:] for row in rows(claims.distinct_claimants(spark, data_dir))
    } == {
        period: (counts.total(), pytest.approx(len(counts), rel=0.05))
        for period, counts in counts_by_period.items()
    }


def test_hashtag_reach_counts_distinct_users(spark, data_dir):
    likers_by_photo = defaultdict(set)
    users_by_tag = defaultdict(set)
    photo_counts = Counter()
    for like in (
        read_table(spark, data_dir, "activity").where("kind = 'like'").collect()
    ):
        likers_by_photo[like.photo_id].add(like.user_id)
    for photo in read_table(spark, data_dir, "photos").collect():
        for tag in set(photo.tags or []) - {None}:
            users_by_tag[tag] |= likers_by_photo[photo.id]
            photo_counts[tag] += 1

    assert {row[0]: row[1:] for row in rows(social.hashtag_reach(spark, data_dir))} == {
        tag: (photo_counts[tag], pytest.approx(len(users), rel=0.05))
        for tag, users in users_by_tag.items()
    }
