"""Predictive models trained on historical claims and applied to recent ones.

Each model is trained only on claims before a cutoff date and scores only claims on or after it, so
its output also serves as a holdout evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    make_dt_interval,
    struct,
    when,
)

from tallyhouse.claims.terms import (
    ESTIMATE_COLUMNS,
    PUBLISH_ORDER,
    publishes,
    with_claim,
)
from tallyhouse.functions.dates import as_date
from tallyhouse.functions.numbers import zero_if_null, signed_log
from tallyhouse.operators.effects import Effect, fit_effects
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import leaves_only_its_result, materialize

_RIDGE_PENALTY = 0.001
_CLAIMANT_TYPE_EFFECT = Effect(["claimant_type_id"], shrinkage=10, few_groups=True)
_RATE_MARGIN = 0.001


def medical_forecast(reserving_tool: DataFrame, learn_before: date | str) -> DataFrame:
    """Predict each revised claim's last medical estimate using only its first worksheet.

    Fits a ridge regression to the log growth from the first estimate to the last. Predicted growth
    is clipped to the training range, so an outlier worksheet still gets a finite forecast.
    """
    worksheet = struct(*PUBLISH_ORDER, *ESTIMATE_COLUMNS)
    first_amount = col("first.medical_amount")
    last_amount = col("last.medical_amount")
    samples = materialize(
        publishes(reserving_tool)
        .where(col("medical_amount") > 0)
        .groupBy("claim_number")
        .agg(F.min(worksheet).alias("first"), F.max(worksheet).alias("last"))
        .where(col("last.entered_on") > col("first.entered_on"))
        .select(
            "claim_number",
            first_amount.alias("first_medical_amount"),
            last_amount.alias("last_medical_amount"),
            (log(last_amount) - log(first_amount)).alias("label"),
            _worksheet_features(col("first")).alias("features"),
            (col("first.entered_on").cast("date") < as_date(learn_before)).alias(
                "is_past"
            ),
        )
    )
    train = samples.where("is_past")
    holdout = samples.where(~col("is_past"))

    min_label, max_label = train.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        holdout = holdout.where(lit(min_label is not None))
        log_growth = lit(min_label)
    else:
        score = _fit_linear_score(
            LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"), train
        )
        log_growth = greatest(lit(min_label), least(score, lit(max_label)))
    predicted = (col("first_medical_amount") * exp(log_growth)).alias(
        "predicted_medical"
    )
    return holdout.select(
        "claim_number", "first_medical_amount", "last_medical_amount", predicted
    )


def _fit_linear_score(
    estimator: LinearRegression | LogisticRegression, train: DataFrame
) -> Column:
    """Fit on ``features`` and ``label`` and return the linear predictor as a column expression."""
    model = estimator.fit(
        train.select(array_to_vector("features").alias("features"), "label")
    )
    weights = model.coefficients.toArray().tolist()
    terms = (col("features")[index] * weight for index, weight in enumerate(weights))
    return sum(terms, lit(model.intercept))


def _worksheet_features(worksheet: Column) -> Column:
    features = [log(worksheet["medical_amount"])]
    for name in ("td_amount", "pd_amount", "expense_amount"):
        amount = worksheet[name]
        features += [signed_log(amount), amount.isNull(), zero_if_null(amount) > 0]
    return array(*(feature.cast("double") for feature in features))


def reopen_risk(
    claimant: DataFrame,
    claim: DataFrame,
    reserve: DataFrame,
    learn_before: date | str,
    early_days: int = 90,
) -> DataFrame:
    """Return each recent claimant's predicted reopen probability and actual outcome.

    The logistic regression uses only the historical reopen rate of the claimant's type and the
    reserve changes entered less than ``early_days`` after the claim was opened.
    """
    samples = _summarize_early_reserves(claimant, claim, reserve, early_days)
    is_train = col("opened_on").cast("date") < as_date(learn_before)
    samples = samples.withColumn("label", col("reopened").cast("double"))
    type_rates = fit_effects(
        samples.where(is_train), "label", "claimant_id", {"type": _CLAIMANT_TYPE_EFFECT}
    )

    rate = col("expected") * (1 - 2 * _RATE_MARGIN) + _RATE_MARGIN
    features = array(
        log(rate / (1 - rate)),
        col("changes").isNull().cast("double"),
        *(signed_log(name) for name in ("changes", "cuts", "net", "raised", "largest")),
    )
    samples = type_rates.predict(samples, "claimant_id").withColumn(
        "features", features
    )
    train = samples.where(is_train)
    holdout = samples.where(~is_train)

    if 0 < type_rates.mean < 1:
        log_odds = _fit_linear_score(
            LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4), train
        )
        risk = 1 / (1 + exp(-log_odds))
    else:
        holdout = holdout.where(lit(not train.isEmpty()))
        risk = lit(type_rates.mean)
    return holdout.select("claimant_id", "reopened", risk.alias("risk"))


@leaves_only_its_result
def _summarize_early_reserves(
    claimant: DataFrame, claim: DataFrame, reserve: DataFrame, early_days: int
) -> DataFrame:
    """Aggregate early reserve changes for every claimant whose claim has an opening date."""
    dated_claimants = with_claim(
        claimant, claim.where(col("opened_on").isNotNull()), "opened_on"
    )
    reopened = col("reopened_date").isNotNull().alias("reopened")
    samples = materialize(
        dated_claimants.select("claimant_id", "claimant_type_id", "opened_on", reopened)
    )
    opening_dates = samples.select("claimant_id", "opened_on")
    amount = col("reserve_amount").cast("double")
    early_stats = (
        skew_join(reserve, opening_dates, ["claimant_id"], spread_by=["reserve_id"])
        .where(col("entered_on") < col("opened_on") + make_dt_interval(lit(early_days)))
        .groupBy("claimant_id")
        .agg(
            count("*").alias("changes"),
            count_if(amount < 0).alias("cuts"),
            F.sum(amount).alias("net"),
            F.sum(when(amount > 0, amount)).alias("raised"),
            F.max(F.abs(amount)).alias("largest"),
        )
    )
    return samples.join(early_stats, "claimant_id", "left")
