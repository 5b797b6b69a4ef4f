"""Statistics of the reserve changes from mergeable sketches, in one pass and one small shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    percentile_approx,
    when,
    year,
)

from tallyhouse.claims.terms import with_reserve_bucket
from tallyhouse.plans.checkpoints import materialize
from tallyhouse.plans.sizing import broadcast_if_small
from tallyhouse.sources.schemas import MONEY

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The sketch stores doubles. Estimates this large lose precision, so the exact amount is looked up.
_MAX_EXACT_DOUBLE_AMOUNT = 1e11


def estimate_amount_quantiles(
    reserve: DataFrame, claim_codes: DataFrame, accuracy: int = 4_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the change amounts in each bucket.

    Each estimate is an amount from the data, with a relative rank error within ``1 / accuracy``.
    """
    changes = with_reserve_bucket(
        reserve.where(col("reserve_amount").isNotNull()), claim_codes
    )
    amount_double = col("reserve_amount").cast("double")
    sketch = percentile_approx(
        amount_double, list(_QUANTILES.values()), accuracy
    ).alias("estimates")
    count = F.count("*").alias("change_count")
    bucket_stats = materialize(changes.groupBy("bucket").agg(count, sketch))
    estimates = {name: col("estimates")[index] for index, name in enumerate(_QUANTILES)}

    if bucket_stats.where(
        exists("estimates", lambda e: F.abs(e) >= _MAX_EXACT_DOUBLE_AMOUNT)
    ).isEmpty():
        amounts = (
            estimate.cast(MONEY).alias(name) for name, estimate in estimates.items()
        )
        return bucket_stats.select("bucket", "change_count", *amounts)
    exact_amounts = (
        F.min(when(amount_double == estimate, col("reserve_amount"))).alias(name)
        for name, estimate in estimates.items()
    )
    with_estimates = changes.join(broadcast_if_small(bucket_stats), "bucket")
    return with_estimates.groupBy("bucket", "change_count").agg(*exact_amounts)


def estimate_distinct_claimants(reserve: DataFrame, precision: int = 14) -> DataFrame:
    """Count changes and estimate distinct claimants per month, per year and overall (``all``).

    Yearly and overall estimates are merged from the monthly HyperLogLog sketches. At the default
    precision the standard error is 0.8%.
    """
    monthly = (
        reserve.where(col("claimant_id").isNotNull() & col("entered_on").isNotNull())
        .groupBy(year("entered_on").alias("year"), month("entered_on").alias("month"))
        .agg(
            F.count("*").alias("changes"),
            hll_sketch_agg("claimant_id", precision).alias("seen"),
        )
    )
    period = (
        when(col("year").isNull(), "all")
        .when(col("month").isNull(), format_string("%04d", "year"))
        .otherwise(format_string("%04d-%02d", "year", "month"))
    )
    return (
        monthly.rollup("year", "month")
        .agg(
            F.sum("changes").alias("change_count"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("claimant_count"),
        )
        .select(period.alias("period"), "change_count", "claimant_count")
    )
