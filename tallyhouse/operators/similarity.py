"""An exact set-similarity join that avoids an all-pairs comparison.

It uses the prefix and position filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008), and the bitmap filter of Sandes et al., "Bitmap Filter: Speeding up
Exact Set Similarity Joins with Bitwise Operations" (2017).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
)

from tallyhouse.operators.groups import with_row_number
from tallyhouse.operators.joins import grid_join, skew_join
from tallyhouse.plans.checkpoints import ScratchSpace, materialize
from tallyhouse.plans.hot_keys import find_self_join_hot_keys


def similar_sets(
    members_df: DataFrame,
    owner_col: str,
    element_col: str,
    min_similarity: float,
    min_size: int = 1,
) -> DataFrame:
    """Return all pairs ``owner_a < owner_b`` with Jaccard ``similarity >= min_similarity``.

    ``members_df`` must have one row per owner and element, without nulls. With elements sorted by
    ascending frequency, the prefixes of two similar sets must overlap. Only prefixes are joined, so
    frequent elements outside them generate no candidates, but still count during verification.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    with ScratchSpace(members_df.sparkSession) as scratch:
        members_df = scratch.save(
            members_df.select(owner_col, element_col).toDF("owner", "element")
        )
        prefixes_df = scratch.save(_prefixes(members_df, threshold, min_size, scratch))
        return materialize(
            _verify_candidates(
                _find_candidate_pairs(prefixes_df, threshold), members_df, threshold
            )
        )


def _meets_threshold(
    overlap: Column, union_size: Column, threshold: Fraction
) -> Column:
    """Check ``overlap / union_size >= threshold`` using integer arithmetic."""
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _prefixes(
    members_df: DataFrame, threshold: Fraction, min_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each set's rarest elements, with ``left`` counting the elements from each one onward."""
    element_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash("element"), lit(64))
    )
    set_stats_df = members_df.groupBy("owner").agg(
        count("*").alias("size"), bit_or(element_bit).alias("bits")
    )
    # Elements with a single owner are the rarest, but can never produce a match.
    shared_elements_df = (
        members_df.groupBy("element")
        .agg(count("*").alias("owners"))
        .where("owners > 1")
    )
    rarity_df = scratch.save(
        skew_join(
            members_df, shared_elements_df, ["element"], spread_by=["owner"]
        ).select("owner", "element", (-col("owners")).alias("rarity"))
    )
    ranked_df = with_row_number(rarity_df, ["owner"], ["rarity", "element"], "left")
    eligible_sets_df = set_stats_df.where(col("size") >= min_size)
    joined_df = skew_join(
        ranked_df, eligible_sets_df, ["owner"], spread_by=["element"], probe=rarity_df
    )
    return joined_df.where(_meets_threshold(col("left"), col("size"), threshold)).drop(
        "rarity"
    )


def _find_candidate_pairs(prefixes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of a smaller set x and a larger set y that may meet the threshold."""

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        columns = ["owner", "size", "bits", "left"]
        return df.select(
            "element", *(col(name).alias(f"{name}_{suffix}") for name in columns)
        )

    # The smaller set needs a shorter prefix, since the other set is at least as large.
    short_prefixes_df = prefixes_df.where(
        _meets_threshold(col("left"), 2 * col("size") - col("left"), threshold)
    )
    hot_elements = find_self_join_hot_keys(prefixes_df, ["element"])
    joined_df = grid_join(
        add_suffix(prefixes_df, "y"),
        add_suffix(short_prefixes_df, "x"),
        ["element"],
        hot=hot_elements,
    )
    total_size = col("size_x") + col("size_y")
    hamming_distance = bit_count(col("bits_x").bitwiseXOR(col("bits_y")))
    max_overlap = least(
        "left_x", "left_y", shiftright(total_size - hamming_distance, 1)
    )
    is_ordered = (col("size_x") < col("size_y")) | (
        (col("size_x") == col("size_y")) & (col("owner_x") < col("owner_y"))
    )
    return (
        joined_df.where(
            is_ordered
            & _meets_threshold(max_overlap, total_size - max_overlap, threshold)
        )
        .select("owner_x", "owner_y", total_size.alias("both_sizes"))
        .distinct()
    )


def _verify_candidates(
    candidates_df: DataFrame, members_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter candidates by exact similarity, looking up the smaller set's elements in the larger."""
    candidate_elements_df = skew_join(
        members_df.toDF("owner_x", "element"),
        candidates_df,
        ["owner_x"],
        spread_by=["element"],
    )
    overlap = col("count")
    union_size = col("both_sizes") - col("count")
    return (
        candidate_elements_df.join(
            members_df.toDF("owner_y", "element"), ["owner_y", "element"], "left_semi"
        )
        .groupBy("owner_x", "owner_y", "both_sizes")
        .count()
        .where(_meets_threshold(overlap, union_size, threshold))
        .select(
            least("owner_x", "owner_y").alias("owner_a"),
            greatest("owner_x", "owner_y").alias("owner_b"),
            (overlap / union_size).alias("similarity"),
        )
    )
