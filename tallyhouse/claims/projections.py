"""Ultimate reserve projections using the chain-ladder method.

Age-to-age development factors are estimated from older opening years, then applied to the
remaining development ages of more recent years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lead,
    lit,
    map_from_entries,
    product,
    sequence,
    struct,
    try_element_at,
    when,
)

from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.sources.schemas import MONEY_TOTAL


def project_ultimate_reserves(triangle: DataFrame, valuation_year: int) -> DataFrame:
    """Return booked and ultimate reserves per bucket and opening year of a development triangle.

    Only claims opened and changes entered by the end of ``valuation_year`` are included. An age's
    factor defaults to 1 if no opening year has developed past it, or if those that have sum to 0 at
    that age. Results are not rounded.

    The triangle has one row per bucket and pair of years, so the window partitions stay small.
    """
    age, booked = col("age"), col("booked")
    age_window = Window.partitionBy("bucket", "age")
    base_amount = when(age < col("latest_age"), booked)
    factor = safe_divide(
        F.sum("year_later").over(age_window), F.sum(base_amount).over(age_window)
    )
    # Set factors only on the oldest year, which covers every age, so each is multiplied in once.
    is_oldest = col("opened_year") == F.min("opened_year").over(age_window)
    cumulative_factor = product("factor").over(
        Window.partitionBy("bucket").orderBy(desc("age"))
    )
    ultimate = booked.cast("double") * col("development_factor")
    return (
        _booked_by_age(triangle, valuation_year)
        .withColumn("factor", coalesce(when(is_oldest, factor), lit(1.0)))
        .withColumn("development_factor", cumulative_factor)
        .where(age == col("latest_age"))
        .select(
            "bucket",
            "opened_year",
            booked.cast(MONEY_TOTAL).alias("booked_amount"),
            "development_factor",
            ultimate.alias("ultimate_amount"),
            (ultimate - booked.cast("double")).alias("unbooked_amount"),
        )
    )


def _booked_by_age(triangle: DataFrame, valuation_year: int) -> DataFrame:
    """Return cumulative ``booked`` at each ``age`` and the next, including ages with no changes."""
    latest_age = (valuation_year - col("opened_year")).alias("latest_age")
    # Changes dated before the claim's opening year are assigned to age 0.
    age = greatest("development_year", lit(0)).alias("age")
    cumulative_window = Window.partitionBy("bucket", "opened_year").orderBy("age")
    return (
        triangle.where(age <= latest_age)
        .groupBy("bucket", "opened_year", age)
        .agg(F.sum("change_amount").alias("change"))
        .repartition("bucket")
        .groupBy("bucket", "opened_year", latest_age)
        .agg(map_from_entries(collect_list(struct("age", "change"))).alias("changes"))
        .withColumn("age", explode(sequence(lit(0), "latest_age")))
        .withColumn(
            "booked",
            F.sum(zero_if_null(try_element_at("changes", "age"))).over(
                cumulative_window
            ),
        )
        .withColumn("year_later", lead("booked").over(cumulative_window))
    )
