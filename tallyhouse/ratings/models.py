"""Rating prediction and top-k series recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
)

from tallyhouse.functions.dates import as_date
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.effects import Effect, fit_effects
from tallyhouse.operators.groups import (
    with_row_number,
    with_global_row_number,
    repeat_rows,
    top_k_per_group,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import leaves_only_its_result, materialize
from tallyhouse.ratings.terms import review_rows, reviews

# Bias terms for series quality, a user's rating tendency, and their residual genre preference.
_SERIES_BIAS = Effect(["series_id"], shrinkage=2)
_USER_BIAS = Effect(["user_id"], shrinkage=1.5)
_USER_GENRE_BIAS = Effect(["user_id", "shelf"], shrinkage=3)

_RANKING_ORDER = ("shortfall", "series_id")


@leaves_only_its_result
def predict_ratings(activity: DataFrame, learn_before: date | str) -> DataFrame:
    """Predict each rating given on or after ``learn_before``, training only on earlier ratings.

    A series or reviewer absent from the training data is treated as average.
    """
    rated = materialize(
        reviews(activity, "user_id", "series_id", "rating", "created_at").dropna()
    )
    is_train = col("created_at").cast("date") < as_date(learn_before)
    train_df = rated.where(is_train)
    min_rating, max_rating = train_df.agg(F.min("rating"), F.max("rating")).first()
    effects = {"quality": _SERIES_BIAS, "generosity": _USER_BIAS}
    model = fit_effects(train_df, "rating", "event_id", effects)
    test_df = rated.where(~is_train & lit(min_rating is not None))
    predicted = greatest(lit(min_rating), least("expected", lit(max_rating)))
    return model.predict(test_df, "event_id").select(
        "event_id",
        "user_id",
        "series_id",
        "rating",
        predicted.alias("predicted_rating"),
    )


@leaves_only_its_result
def recommend(
    activity: DataFrame, series: DataFrame, accounts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` series by ``score`` that each account has not reviewed.

    The score is the model's predicted rating; accounts without ratings get the top series overall.
    The result is the model's exact top ``k``, with ties broken by lower series id, but no account
    is scored against the whole catalogue. The ranking within a genre is the same for all users, so
    only the top series of each relevant genre are considered as candidates.
    """
    catalogue = series.select(
        col("id").alias("series_id"), "title", "genre", _genre_join_key()
    )
    users = accounts.select(col("id").alias("user_id"))
    user_reviews = materialize(
        skew_join(
            reviews(activity, "user_id", "series_id", "rating"),
            catalogue.select("series_id", "shelf"),
            ["series_id"],
            spread_by=["event_id"],
            probe=review_rows(activity),
        )
    )
    effects = {
        "quality": _SERIES_BIAS,
        "generosity": _USER_BIAS,
        "taste": _USER_GENRE_BIAS,
    }
    model = fit_effects(user_reviews, "rating", "event_id", effects)

    series_scores = catalogue.join(model.tables["quality"], "series_id", "left")
    series_scores = series_scores.select(
        "shelf", "series_id", (-zero_if_null("quality")).alias("shortfall")
    )
    genre_rankings = materialize(
        with_row_number(series_scores, ["shelf"], _RANKING_ORDER, "depth")
    )
    user_genres = materialize(
        user_reviews.groupBy("user_id", "shelf")
        .agg(count_distinct("series_id").alias("reviewed"))
        .join(model.tables["taste"], ["user_id", "shelf"], "left")
        .join(users, "user_id", "left_semi")
    )
    candidates = _reviewed_genre_candidates(
        user_genres, genre_rankings, user_reviews, k
    ).unionByName(_unreviewed_genre_candidates(users, user_genres, genre_rankings, k))
    top_candidates = top_k_per_group(
        candidates, ["user_id"], [desc("appeal"), "series_id"], k
    )
    score = (col("appeal") + zero_if_null("generosity") + model.mean).alias("score")
    scored = top_candidates.join(model.tables["generosity"], "user_id", "left")
    recommendations = materialize(scored.select("user_id", "place", "series_id", score))
    # The join key is skewed: a few top series are recommended to nearly every user.
    enriched = skew_join(
        recommendations, catalogue, ["series_id"], spread_by=["user_id"]
    )
    return enriched.select("user_id", "place", "series_id", "title", "genre", "score")


def _genre_join_key() -> Column:
    """Build a null-safe genre join key, so series without a genre also match each other."""
    return coalesce(concat(lit(":"), "genre"), lit("")).alias("shelf")


def _reviewed_genre_candidates(
    user_genres: DataFrame, genre_rankings: DataFrame, user_reviews: DataFrame, k: int
) -> DataFrame:
    """Return at least the top ``k`` unreviewed series in each genre an account has reviewed."""
    candidate_ranks = repeat_rows(
        user_genres.withColumn("depth", col("reviewed") + k), "depth"
    )
    return (
        skew_join(
            candidate_ranks, genre_rankings, ["shelf", "depth"], spread_by=["user_id"]
        )
        .join(
            user_reviews.select("user_id", "series_id").distinct(),
            ["user_id", "series_id"],
            "left_anti",
        )
        .select(
            "user_id",
            "series_id",
            (zero_if_null("taste") - col("shortfall")).alias("appeal"),
        )
    )


def _unreviewed_genre_candidates(
    users: DataFrame, user_genres: DataFrame, genre_rankings: DataFrame, k: int
) -> DataFrame:
    """Return at least the top ``k`` series across all genres an account has not reviewed.

    These genres have no user-genre bias, so all accounts share one global ranking. It holds ``k``
    series per genre, so each reviewed genre displaces the other series by at most ``k`` ranks.
    """
    top_series = materialize(genre_rankings.where(col("depth") <= k))
    global_ranking = materialize(
        with_global_row_number(top_series, _RANKING_ORDER, "standing")
    )
    genre_counts = user_genres.groupBy("user_id").count()
    max_rank = least(
        (zero_if_null("count") + 1) * k, top_series.agg(count("*")).scalar()
    )
    rank_limits = users.join(genre_counts, "user_id", "left").select(
        "user_id", max_rank.alias("standing")
    )
    candidate_ranks = repeat_rows(materialize(rank_limits), "standing")
    return (
        skew_join(candidate_ranks, global_ranking, ["standing"], spread_by=["user_id"])
        .join(user_genres, ["user_id", "shelf"], "left_anti")
        .select("user_id", "series_id", (-col("shortfall")).alias("appeal"))
    )
