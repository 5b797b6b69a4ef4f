"""Tests that models outperform their baselines on held-out rows without data leakage."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count, desc, lit, when

from tallyhouse.claims import forecasts
from tallyhouse.ratings import models
from tallyhouse.ratings.terms import reviews
from tallyhouse.social import segments
from tallyhouse.sources.schemas import MONEY, RATING, SCHEMAS
from tallyhouse.sources.tables import read_tables
from tests.support import plans_of_writes, rows

NEW_YEAR = "1/1/2019"
MIDYEAR = "7/1/2019"
LONG_AGO = "1/1/1990"


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return read_tables(spark, sample_dir, *SCHEMAS)


@pytest.fixture(scope="module")
def hostile(spark, hostile_dir):
    return read_tables(spark, hostile_dir, *SCHEMAS)


def select_tables(tables, *names):
    return [tables[name] for name in names]


def numbers(df, *columns):
    """Return the given columns as float arrays, sorted by the DataFrame's first column."""
    return np.array(rows(df.orderBy(df.columns[0]).select(*columns)), dtype=float).T


def replace_where(df, column, condition, value):
    return df.withColumn(column, when(condition, value).otherwise(col(column)))


def test_medical_forecast_beats_initial_estimate_without_future_data_leakage(sample):
    worksheets_df = sample["reserving_tool"]
    forecast_df = forecasts.medical_forecast(worksheets_df, NEW_YEAR)
    initial, actual, predicted = numbers(forecast_df, *forecast_df.columns[1:])
    assert len(initial) >= 100
    assert (
        np.abs(np.log(predicted / actual)).mean()
        < 0.7 * np.abs(np.log(initial / actual)).mean()
    )

    scored_worksheets_df = worksheets_df.join(
        forecast_df.select("claim_number"), "claim_number"
    ).select(*worksheets_df.columns)
    future_worksheets_df = scored_worksheets_df.withColumns(
        {
            "entered_on": lit("2030-01-01").cast("timestamp_ntz"),
            "td_amount": lit(9).cast(MONEY),
        }
    )
    rerun_df = forecasts.medical_forecast(
        worksheets_df.union(future_worksheets_df), NEW_YEAR
    )
    assert numbers(rerun_df, "predicted_medical")[0] == pytest.approx(predicted)


def test_reopen_risk_ranks_reopened_claimants_higher_without_target_leakage(sample):
    claimant_df, claim_df, reserve_df = select_tables(
        sample, "claimant", "claim", "reserve"
    )
    scored_df = forecasts.reopen_risk(claimant_df, claim_df, reserve_df, NEW_YEAR)
    claimant_ids, reopened, risk = numbers(scored_df, *scored_df.columns)
    assert ((0 <= risk) & (risk <= 1)).all()
    assert (risk[reopened == 1][:, None] > risk[reopened == 0]).mean() > 0.75

    masked_claimant_df = replace_where(
        claimant_df,
        "reopened_date",
        col("claimant_id").isin(claimant_ids.tolist()),
        None,
    )
    future_reserve_df = reserve_df.withColumn(
        "entered_on", lit("2030-01-01").cast("timestamp_ntz")
    )
    rerun_df = forecasts.reopen_risk(
        masked_claimant_df, claim_df, reserve_df.union(future_reserve_df), NEW_YEAR
    )
    assert numbers(rerun_df, "risk")[0] == pytest.approx(risk)


def test_predict_ratings_beats_mean_baseline_without_target_leakage(sample):
    activity_df = sample["activity"]
    is_holdout = col("created_at") >= "2019-07-01"
    predictions_df = models.predict_ratings(activity_df, MIDYEAR)
    actual, predicted = numbers(predictions_df, "rating", "predicted_rating")
    assert np.sqrt(((actual - predicted) ** 2).mean()) < 0.75 * actual.std()

    masked_activity_df = replace_where(
        activity_df, "rating", is_holdout & (col("rating") > 0), lit(1).cast(RATING)
    )
    rerun_df = models.predict_ratings(masked_activity_df, MIDYEAR)
    assert numbers(rerun_df, "predicted_rating")[0] == pytest.approx(predicted)


@pytest.mark.parametrize(
    ("model", "inputs"),
    [
        (forecasts.medical_forecast, ["reserving_tool"]),
        (forecasts.reopen_risk, ["claimant", "claim", "reserve"]),
        (models.predict_ratings, ["activity"]),
    ],
)
def test_predictions_are_finite_on_edge_case_data_and_empty_without_training_data(
    hostile, model, inputs
):
    predictions_df = model(*select_tables(hostile, *inputs), NEW_YEAR)
    (predicted,) = numbers(predictions_df, predictions_df.columns[-1])
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    untrained_df = model(*select_tables(hostile, *inputs), LONG_AGO)
    assert rows(untrained_df) == [] and untrained_df.dtypes == predictions_df.dtypes


def test_recommend_returns_top_k_of_all_unseen_series(hostile, as_if_huge):
    activity_df, series_df, accounts_df = select_tables(
        hostile, "activity", "series", "accounts"
    )
    sparse_inputs = activity_df.where(col("event_id") < 300), series_df, accounts_df
    seen_pairs = set(
        rows(reviews(sparse_inputs[0], "user_id", "series_id").drop("event_id"))
    )
    all_pairs = {
        (user.id, series.id)
        for user in accounts_df.collect()
        for series in series_df.collect()
    }

    full_ranking = rows(models.recommend(*sparse_inputs, k=series_df.count()))
    assert {
        (user_id, series_id) for user_id, _, series_id, *_ in full_ranking
    } == all_pairs - seen_pairs
    top_scores = {row[:2]: row[-1] for row in full_ranking if row[1] <= 2}
    assert {
        row[:2]: row[-1] for row in rows(models.recommend(*sparse_inputs, k=2))
    } == pytest.approx(top_scores)


def recommend_top_rated(train_df, user_ids, min_ratings=10):
    """Return each user's top ten unseen series by unweighted mean rating."""
    mean_ratings_df = train_df.groupBy("series_id").agg(
        avg("rating").alias("mean"), count("rating").alias("n")
    )
    ranked_series = rows(
        mean_ratings_df.where(col("n") >= min_ratings).orderBy(
            desc("mean"), "series_id"
        )
    )
    seen_pairs = set(rows(train_df.select("user_id", "series_id")))
    return {
        user_id: [
            series_id
            for series_id, *_ in ranked_series
            if (user_id, series_id) not in seen_pairs
        ][:10]
        for user_id in user_ids
    }


def test_recommended_series_have_high_holdout_ratings(sample):
    activity_df, series_df, accounts_df = select_tables(
        sample, "activity", "series", "accounts"
    )
    is_train = col("created_at") < "2019-01-01"
    recommendations_df = models.recommend(
        activity_df.where(is_train), series_df, accounts_df
    )
    ranks_by_user = defaultdict(list)
    for user_id, rank in sorted(rows(recommendations_df.select("user_id", "place"))):
        ranks_by_user[user_id].append(rank)
    assert list(ranks_by_user.values()) == [list(range(1, 11))] * accounts_df.count()

    holdout_df = reviews(
        activity_df.where(~is_train), "user_id", "series_id", "rating"
    ).dropna()
    (recommended_ratings,) = numbers(
        holdout_df.join(recommendations_df, ["user_id", "series_id"]), "rating"
    )
    assert (
        len(recommended_ratings) >= 20
        and recommended_ratings.mean() > numbers(holdout_df, "rating").mean() + 1
    )

    train_df = reviews(activity_df.where(is_train), "user_id", "series_id", "rating")
    baseline_recs = recommend_top_rated(
        train_df.join(series_df, train_df.series_id == series_df.id, "left_semi"),
        ranks_by_user,
    )
    holdout_rows = rows(holdout_df.select("user_id", "series_id", "rating"))
    baseline_ratings = [
        float(rating)
        for user_id, series_id, rating in holdout_rows
        if series_id in baseline_recs.get(user_id, ())
    ]
    assert (
        len(baseline_ratings) >= 20
        and recommended_ratings.mean() > np.mean(baseline_ratings) - 0.1
    )


def test_recommend_salts_joins_skewed_by_popular_series(hostile, as_if_huge):
    plans = []
    with plans_of_writes(plans.append):
        models.recommend(*select_tables(hostile, "activity", "series", "accounts"))
    *_, selection_plan, enrichment_plan = plans
    assert re.search(r"Join \[shelf#\d+, depth#\d+L, _salt", selection_plan)
    assert re.search(r"Join \[standing#\d+L, _salt", selection_plan)
    assert re.search(r"Join \[series_id#\d+L, _salt", enrichment_plan)


def test_accounts_that_like_nearly_all_photos_are_segmented_as_automated(sample):
    accounts_df, photos_df, activity_df = select_tables(
        sample, "accounts", "photos", "activity"
    )
    segments_pdf = segments.account_segments(
        accounts_df, photos_df, activity_df
    ).toPandas()
    action_counts = segments_pdf[list(segments.FEATURE_COLUMNS)].sum(axis="columns")
    assert len(segments_pdf) == accounts_df.count()
    assert (
        (segments_pdf.segment == "automated")
        == (segments_pdf.likes_given > 0.9 * photos_df.count())
    ).all()
    assert set(segments_pdf.segment[action_counts == 0]) == {"idle"}
    mean_actions_by_segment = (
        action_counts.groupby(segments_pdf.segment).mean().sort_values()
    )
    assert list(mean_actions_by_segment.index) == [
        "idle",
        "casual",
        "engaged",
        "automated",
    ]


def test_all_accounts_are_idle_without_activity(hostile):
    accounts_df, photos_df, activity_df = select_tables(
        hostile, "accounts", "photos", "activity"
    )
    segments_df = segments.account_segments(
        accounts_df, photos_df.limit(0), activity_df.limit(0)
    )
    assert rows(segments_df.groupBy("segment").count()) == [
        ("idle", accounts_df.count())
    ]
