"""Find word forms that reveal an entity without cross joining all forms and entities.

Documents with the same set of entities form a *group*. Within a group, a form's document count is a
lower bound on its co-occurrence count with each entity, and is exact unless another group also
contains both. Most forms are therefore scored in closed form, once per distinct document frequency
among the group's entities.

A pair shared by two groups must appear in one that is not the entity's largest. The largest group
(the ``spared`` column) is therefore excluded from pair generation and only used to look up pairs
found elsewhere. For example, a directory of addresses that each also appear in a letter costs only
as much to process as the letters do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_set,
    count,
    exists,
    explode,
    greatest,
    lit,
    log,
    max_by,
    size,
    struct,
    try_divide,
    xxhash64,
)

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.joins import grid_join, skew_join
from tallyhouse.plans.checkpoints import ScratchSpace
from tallyhouse.plans.hot_keys import find_join_hot_keys

# Wildcard for all entities in a group that have the same document frequency.
ANY_ENTITY = ""

_RISK_COLUMNS = ("group", "with_entity", "entity", "form")


@dataclass(frozen=True)
class RiskEstimator:
    """Estimates disclosure risk from document frequencies in a corpus of ``total`` documents.

    A form's document frequency is read from the ``with_form`` column.
    """

    total: int
    threshold: float
    smoothing: float

    def reveals(self, joint_count: Column, entity_count: Column) -> Column:
        """Check whether disclosure risk, non-decreasing in ``joint_count``, meets the threshold."""
        self_info = log(self.total / entity_count)
        smoothing_term = self.smoothing * (2 - joint_count / entity_count)
        pmi = self_info + log(
            joint_count / greatest("with_form", joint_count + smoothing_term)
        )
        return try_divide(pmi, self_info) >= self.threshold

    def may_reveal(self, entity_count: Column) -> Column:
        """Return false if the form is too common to reveal the entity even at full co-occurrence."""
        max_form_count = ceil(
            entity_count * F.pow(self.total / entity_count, 1 - self.threshold)
        )
        return col("with_form") <= max_form_count


def find_risky_forms(
    tagged_docs: DataFrame,
    form_counts: DataFrame,
    estimate: RiskEstimator,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find each ``form`` in a ``group`` that reveals an ``entity``, with the entity's frequency.

    ``tagged_docs`` has the ``group``, ``entities`` and ``forms`` of each document with entities.
    ``form_counts`` has each form's corpus-wide document frequency, ``with_form``.
    """
    mentions = scratch.save(_get_entity_mentions(tagged_docs, scratch))
    candidates = scratch.save(
        _find_candidate_forms(tagged_docs, form_counts, mentions, estimate, scratch)
    )
    risky_levels = F.filter(
        "levels", lambda level: estimate.reveals(col("in_group"), level)
    )
    single_group_risks = candidates.select(
        "group", explode(risky_levels), lit(ANY_ENTITY), "form"
    ).toDF(*_RISK_COLUMNS)

    shared_forms = candidates.where(col("with_form") > col("in_group")).drop("levels")
    pairs = scratch.save(_pairs(mentions, shared_forms, estimate))
    risky_pairs = scratch.save(_filter_risky_pairs(pairs, shared_forms, estimate))
    other_group_risks = skew_join(
        pairs, risky_pairs, ["entity", "form"], "left_semi", spread_by=["group"]
    )
    largest_group_risks = risky_pairs.where(col("in_group").isNotNull())
    return single_group_risks.union(other_group_risks.select(*_RISK_COLUMNS)).union(
        largest_group_risks.select(*_RISK_COLUMNS)
    )


def _get_entity_mentions(tagged_docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """List each group's entities with their frequency ``with_entity`` and largest group ``spared``.

    Entities that occur in the same set of groups have the same disclosure risks, so they are
    deduplicated to a single representative.
    """
    exploded = tagged_docs.withColumns(
        {"size": size("forms"), "entity": explode("entities")}
    )
    totals = count("*").alias("documents"), F.sum("size").alias("size")
    mentions = exploded.groupBy("group", "entity").agg(*totals)
    digest = array(*(bit_xor(xxhash64(lit(seed), "group")) for seed in range(2)))
    largest_group = max_by("group", struct("size", "group")).alias("spared")
    representatives = scratch.save(
        mentions.groupBy("entity")
        .agg(
            F.sum("documents").alias("with_entity"),
            largest_group,
            digest.alias("groups"),
        )
        .groupBy("with_entity", "spared", "groups")
        .agg(F.min("entity").alias("entity"))
        .drop("groups")
    )
    group_entities = mentions.select("group", "entity")
    return skew_join(
        group_entities, representatives, ["entity"], spread_by=["group"], probe=exploded
    )


def _find_candidate_forms(
    tagged_docs: DataFrame,
    form_counts: DataFrame,
    mentions: DataFrame,
    estimate: RiskEstimator,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the forms in each group that may reveal one of its entities.

    ``levels`` holds the distinct document frequencies of the group's entities, and ``in_group`` is
    the number of the group's documents that contain the form.
    """
    forms = tagged_docs.select("group", explode("forms").alias("form"))
    group_counts = forms.groupBy("group", "form").agg(count("*").alias("in_group"))
    levels = mentions.groupBy("group").agg(collect_set("with_entity").alias("levels"))
    with_counts = skew_join(
        group_counts, form_counts, ["form"], spread_by=["group"], probe=forms
    )
    with_levels = skew_join(
        with_counts, scratch.save(levels), ["group"], spread_by=["form"], probe=forms
    )
    return with_levels.where(exists("levels", lambda level: estimate.may_reveal(level)))


def _pairs(mentions: DataFrame, forms: DataFrame, estimate: RiskEstimator) -> DataFrame:
    """Pair each entity with the candidate forms from all of its groups except the largest."""
    other_mentions = mentions.where(col("group") != col("spared"))
    join_keys = ["group"]
    hot_keys = find_join_hot_keys(other_mentions, forms, join_keys)
    pairs = (
        grid_join(other_mentions, forms, join_keys, hot=hot_keys)
        if hot_keys
        else other_mentions.join(forms, join_keys)
    )
    return pairs.where(estimate.may_reveal(col("with_entity")))


def _filter_risky_pairs(
    pairs: DataFrame, forms: DataFrame, estimate: RiskEstimator
) -> DataFrame:
    """Keep the pairs whose disclosure risk meets the threshold.

    In the result, ``group`` is the entity's largest group and ``in_group`` is the form's count in
    that group, or null if the form does not occur there.
    """
    rekeyed = pairs.withColumn("group", col("spared"))
    pair_counts = rekeyed.groupBy(*_RISK_COLUMNS, "with_form").agg(
        F.sum("in_group").alias("elsewhere")
    )
    lookup = forms.drop("with_form")
    join_keys = ["group", "form"]
    joined = skew_join(
        pair_counts, lookup, join_keys, "left", spread_by=["entity"], probe=rekeyed
    )
    joint_count = col("elsewhere") + zero_if_null("in_group")
    return joined.where(estimate.reveals(joint_count, col("with_entity")))
