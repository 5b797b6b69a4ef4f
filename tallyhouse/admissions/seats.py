"""Allocate limited school seats by score and ranked preferences.

The result is equivalent to applicants choosing one at a time in priority order. To avoid a
sequential pass, all applicants choose in parallel, each full school sets a cutoff at the last
applicant it can admit, and those who miss the cutoff choose again. Cutoffs only tighten, and each
iteration finalizes at least the next school to fill, so the iteration count depends on the number
of schools rather than the number of applicants.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, posexplode, struct

from tallyhouse.admissions.cleaning import UNASSIGNED_SCHOOL, drop_blank_rows
from tallyhouse.admissions.preferences import assigned_school, preferred_schools
from tallyhouse.operators.groups import top_k_per_group
from tallyhouse.operators.joins import salted_join, skew_join
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.checkpoints import leaves_only_its_result, materialize
from tallyhouse.plans.hot_keys import HotKeys
from tallyhouse.plans.sizing import will_broadcast

_SCHOOL_KEYS = ("school_year", "school")
_PRIORITY_ORDER = ("handicap", "submitted_at", "student_id")
# Greater than any negated 32-bit score, so null scores sort last.
_NULL_SCORE_SENTINEL = 2**32


@leaves_only_its_result
def allocate_seats(school_results: DataFrame) -> DataFrame:
    """Return each applicant's allocated ``school`` and its ``wish_rank``, or nulls if unallocated.

    A school's capacity each year is the number of forms that list it as assigned. Applicants are
    ranked by score (descending, nulls last), then by earliest submission, then by lowest id. Each
    gets their top preference not filled by higher-ranked applicants. Rows with a null submission
    time are excluded.
    """
    applicants = drop_blank_rows(school_results)
    by_school = OrderedGroups.of(
        materialize(_get_preferences_with_seats(applicants)),
        _SCHOOL_KEYS,
        _PRIORITY_ORDER,
    )
    cutoffs = None
    while True:
        choices = by_school.narrowed(
            partial(_get_top_eligible_preferences, cutoffs=cutoffs, hot=by_school.hot)
        )
        ranked = choices.with_running_total("place", lit(1)).to_frame()
        excess = (col("place") - col("seats")).alias("excess")
        boundary_rows = ranked.select(
            *_SCHOOL_KEYS, struct(*_PRIORITY_ORDER).alias("cutoff"), excess
        )
        boundary_rows = materialize(boundary_rows.where(col("excess").isin(0, 1)))
        if boundary_rows.where(col("excess") == 1).isEmpty():
            break
        cutoffs = boundary_rows.where(col("excess") == 0).drop("excess")
    allocations = choices.to_frame().select("student_id", "school", "wish_rank")
    return applicants.select("student_id", "school_year").join(
        allocations, "student_id", "left"
    )


def _get_preferences_with_seats(applicants: DataFrame) -> DataFrame:
    """Return one row per preference for a school with ``seats``, with the applicant's priority."""
    seats = materialize(
        applicants.groupBy("school_year", assigned_school().alias("school"))
        .agg(count("*").alias("seats"))
        .where(col("school") != UNASSIGNED_SCHOOL)
    )
    preferences = applicants.select(
        "school_year",
        coalesce(-col("overall_score").cast("long"), lit(_NULL_SCORE_SENTINEL)).alias(
            "handicap"
        ),
        "submitted_at",
        "student_id",
        posexplode(preferred_schools()).alias("wish_rank", "school"),
    ).withColumn("wish_rank", col("wish_rank") + 1)
    return skew_join(preferences, seats, _SCHOOL_KEYS, spread_by=["student_id"])


def _get_top_eligible_preferences(
    wishes: DataFrame, cutoffs: DataFrame | None, hot: HotKeys | None
) -> DataFrame:
    """Return each applicant's top preference among schools whose cutoff, if any, they meet."""
    if cutoffs is not None:
        hot = None if will_broadcast(cutoffs) else hot
        with_cutoffs = salted_join(
            wishes, cutoffs, _SCHOOL_KEYS, "left", spread_by=["student_id"], hot=hot
        )
        is_eligible = isnull("cutoff") | (struct(*_PRIORITY_ORDER) <= col("cutoff"))
        wishes = with_cutoffs.where(is_eligible).drop("cutoff")
    return top_k_per_group(wishes, ["student_id"], ["wish_rank"], 1).drop("place")
