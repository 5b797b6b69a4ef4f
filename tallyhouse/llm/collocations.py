"""Collocation mining: find phrases whose words occur together far more often than separately.

A phrase with count ``a`` can be split into a left part with count ``l`` and a right part with count
``r``. ``a / l * a / r`` measures how strongly each part predicts the other, and a phrase's score is
the minimum over all of its splits. All counts come from stripes (per-prefix next-word counts).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    map_values,
    sequence,
    size,
    split,
    struct,
)

from tallyhouse.llm.stripes import (
    PrefixHints,
    extract_frequent_phrases,
    build_merged_stripes,
    plan_stripe_buckets,
)
from tallyhouse.operators.groups import top_k_per_group
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import leaves_only_its_result, materialize
from tallyhouse.plans.sizing import broadcast_if_small
from tallyhouse.session import settings

UNDETERMINED = "und"

# Score in integer millionths. Decimal arithmetic keeps it exact for counts of up to 16 digits.
_SCORE_EXPR = "1000000 * cast(a AS decimal(19)) * a div (cast(l AS decimal(19)) * r)"
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class MiningConfig:
    """Settings for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is
    *subsumed* if a longer candidate containing it has at least ``subsumed_percent`` of its count.

    The other settings affect only speed and memory. ``shard_size`` is the number of occurrences of
    a prefix per stripe shard. ``filter_bytes`` is the size of the broadcast filter of frequent
    prefixes, whose pruning degrades once the prefix count exceeds half its size in bytes.
    ``bucket_bytes`` is the approximate amount of text whose stripes are merged together, and
    ``fanout`` is the maximum number of partitions that one shuffle splits a batch into.
    """

    max_words: int = 3
    min_count: int = 10
    subsumed_percent: int = 50
    shard_size: int = 20_000
    filter_bytes: int = 16 << 20
    bucket_bytes: int = 2 << 20
    fanout: int = 512

    def __post_init__(self) -> None:
        if min(self.max_words, self.fanout) < 2 or self.min_count < 1:
            raise ValueError(
                "max_words and fanout must be at least 2, and min_count at least 1"
            )


@leaves_only_its_result
def score_phrases(docs: DataFrame, mining: MiningConfig = MiningConfig()) -> DataFrame:
    """Return every candidate ``phrase`` per ``lang`` with its ``score`` and ``is_subsumed`` flag.

    The score, in millionths and rounded down, comes from the lowest-scoring split (the earliest on
    ties). ``a``, ``l`` and ``r`` are that split's counts, and ``n`` is the language's word count.

    Texts are processed in full, with only A-Z lowercased. Words are delimited by spaces and tabs,
    and phrases never cross a line break or ``.,;:!?``. Overlapping occurrences and duplicate rows
    are all counted. A null ``lang`` becomes ``und`` and null text is treated as empty. Other
    columns are ignored.
    """
    texts = docs.select(coalesce("lang", lit(UNDETERMINED)).alias("lang"), "text")
    buckets = plan_stripe_buckets(texts, mining.bucket_bytes, mining.fanout)
    levels = [materialize(build_merged_stripes(texts, None, mining.min_count, buckets))]
    for prefix_length in range(1, mining.max_words):
        hints = PrefixHints.of(
            extract_frequent_phrases(levels[-1]),
            prefix_length,
            mining.shard_size,
            mining.filter_bytes,
        )
        level = build_merged_stripes(texts, hints, mining.min_count, buckets)
        levels.append(materialize(level.where(size("next_words") > 0)))
    word_counts = materialize(levels[0].groupBy("lang").agg(F.sum("total").alias("n")))
    stripes = reduce(DataFrame.union, levels[1:])
    # Each part of a candidate is itself frequent, so its count is in a shorter prefix's stripe.
    subphrases = extract_frequent_phrases(reduce(DataFrame.union, levels[:-1]))
    prefixes = materialize(subphrases.toDF("lang", "prefix", "total"))

    candidates = extract_frequent_phrases(stripes)
    is_subsumed = 100 * col("most") >= mining.subsumed_percent * col("a")
    return (
        _find_weakest_splits(candidates, prefixes)
        .join(
            _get_max_extension_counts(candidates, stripes), ["lang", "phrase"], "left"
        )
        .join(broadcast_if_small(word_counts), "lang")
        .withColumn("is_subsumed", is_subsumed.eqNullSafe(True))
        .select("lang", "phrase", "a", "l", "r", "n", "score", "is_subsumed")
    )


@leaves_only_its_result
def top_phrases(
    docs: DataFrame, k: int = 2000, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the top ``k`` non-subsumed phrases per language from ``score_phrases``.

    ``rank`` starts at 1. Ties on score are broken by higher frequency, then by UTF-8 byte order.
    """
    phrases = score_phrases(docs, mining).where(~col("is_subsumed"))
    order = [desc("score"), desc("a"), "phrase"]
    ranked = top_k_per_group(_prefilter_top_k(phrases, k), ["lang"], order, k)
    rank = col("place").cast("long").alias("rank")
    with settings(
        docs.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(k)}
    ):
        return materialize(
            ranked.select("lang", rank, "phrase", "a", "l", "r", "n", "score")
        )


def _find_weakest_splits(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each candidate with the ``score``, ``l`` and ``r`` of its lowest-scoring split."""
    words = split("phrase", " ")
    split_pos = col("cut")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size(words) - 1)))
    parts = {
        "l": F.slice(words, 1, split_pos),
        "r": F.slice(words, split_pos + 1, size(words)),
    }
    with_counts = splits
    for name, part in parts.items():
        totals = prefixes.select("lang", "prefix", col("total").alias(name))
        prefix = concat_ws(" ", part)
        keyed = with_counts.withColumn("prefix", prefix)
        probe = splits.withColumn("prefix", prefix)
        with_counts = skew_join(
            keyed, totals, ["lang", "prefix"], spread_by=["phrase"], probe=probe
        )
    weakest = F.min(struct(expr(_SCORE_EXPR).alias("score"), "cut", *parts)).alias(
        "weakest"
    )
    by_phrase = with_counts.groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), weakest
    )
    return by_phrase.select("lang", "phrase", "a", "weakest.*")


def _get_max_extension_counts(candidates: DataFrame, stripes: DataFrame) -> DataFrame:
    """Return the highest count, ``most``, of any longer candidate containing each ``phrase``.

    Only one-word extensions are checked, since adding words cannot make a phrase more frequent.
    """
    max_count = array_max(map_values("next_words")).alias("most")
    right_extensions = stripes.select("lang", col("prefix").alias("phrase"), max_count)
    left_extensions = candidates.select("lang", split("phrase", " ", 2)[1], "a")
    extensions = right_extensions.union(left_extensions).where(
        col("phrase").contains(" ")
    )
    return extensions.groupBy("lang", "phrase").agg(F.max("most").alias("most"))


def _prefilter_top_k(phrases: DataFrame, k: int) -> DataFrame:
    """Keep phrases in score bands with fewer than ``k`` same-language phrases in higher bands."""
    banded = phrases.withColumn(
        "band", floor(log2(col("score") + 1) * _BANDS_PER_DOUBLING)
    )
    running_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    )
    bands = (
        banded.groupBy("lang", "band")
        .count()
        .withColumn("above", running_count - col("count"))
    )
    top_bands = materialize(bands.where(col("above") < k).select("lang", "band"))
    return banded.join(broadcast_if_small(top_bands), ["lang", "band"], "left_semi")
