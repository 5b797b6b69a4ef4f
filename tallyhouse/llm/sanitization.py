"""Redact personal data and the terms that could re-identify it (Sánchez and Batet, 2016).

Masking an address is of little use if the name beside it occurs nowhere else. A term's *disclosure
risk* for a protected entity is their pointwise mutual information divided by the entity's
information content, both estimated from corpus-wide document frequencies. A risk of 1 means the
term fully identifies the entity. A term at or above the threshold is generalized to a prefix, or
removed if the prefix also reaches the threshold. See ``disclosure`` for how counts are computed.

This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    md5,
    regexp_extract_all,
    reverse,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    upper,
    when,
)

from tallyhouse.llm.corpus import row_key, temp_column_name, with_findings
from tallyhouse.llm.disclosure import ANY_ENTITY, RiskEstimator, find_risky_forms
from tallyhouse.llm.expressions import (
    one_based_range,
    let,
    matches,
    prefix_scan,
    replace_spans,
)
from tallyhouse.llm.identifiers import DETECTORS, Detector, find_identifier_spans
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import ScratchSpace, materialize

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTH = 3


@dataclass(frozen=True)
class SanitizationPolicy:
    """Configures which identifiers are protected and when a term counts as revealing.

    A few observations cannot prove that a term never occurs without the entity. The number of
    documents with the term but not the entity therefore has a floor of ``smoothing``, rising to
    twice that as fewer of the entity's documents contain the term. Larger counts are unchanged.
    """

    detectors: Sequence[Detector] = DETECTORS
    threshold: float = 0.8
    smoothing: float = 1.0


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Add ``sanitized_text`` and the ``spans`` of the original text that were replaced.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``replacement``. The kind is the detector's kind, or ``generalized`` or ``removed`` for a
    revealing term. Revealing terms are replaced throughout any document containing their entity,
    regardless of distance from it. Documents without identifiers are never modified.

    Texts are scanned in full. A null text stays null and has no spans. Spans with the same start
    are listed in detector order, and a nested span does not add a second mask. Duplicate rows count
    as separate documents, and an entity is assessed even if it appears in only one text.
    """
    terms_col = temp_column_name()
    text = _text_or_empty()
    revealing_df = _find_revealing_terms(docs, policy).withColumnRenamed(
        "terms", terms_col
    )

    def build_spans(identifiers: Column) -> Column:
        masks = transform(
            identifiers, lambda span: _build_span(span, span["rank"], span["kind"])
        )
        term_spans = _find_term_spans(text, col(terms_col), rank=len(policy.detectors))
        merged = _drop_covered_spans(
            sort_array(concat(masks, term_spans)), rank=len(policy.detectors)
        )
        spans = when(isnull(terms_col), masks).otherwise(merged)
        return transform(spans, lambda span: span.dropFields("rank"))

    identifier_spans = find_identifier_spans(text, policy.detectors)
    return (
        with_findings(docs, revealing_df, only_if=size(identifier_spans) > 0)
        .withColumn("spans", let(identifier_spans, build_spans))
        .withColumn("sanitized_text", replace_spans(col("text"), col("spans")))
        .drop(terms_col)
    )


def with_sanitized_texts(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Replace ``text`` with its sanitized version from ``sanitize``, keeping the same columns."""
    sanitized_df = sanitize(
        docs.select("doc_id", "text", struct("*").alias("doc")), policy
    )
    updated_doc = col("doc").withField("text", col("sanitized_text"))
    return sanitized_df.select(updated_doc.alias("doc")).select("doc.*")


def _find_revealing_terms(docs: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Return the sorted revealing ``terms`` per affected ``row_key``, with ``remove`` flags."""
    estimator = RiskEstimator(docs.count(), policy.threshold, policy.smoothing)
    forms_df = docs.select(
        explode(let(_extract_terms(_text_or_empty()), _with_generalized_terms)).alias(
            "form"
        )
    )
    counts_df = forms_df.groupBy("form").agg(count("*").alias("with_form"))
    with ScratchSpace(docs.sparkSession) as scratch:
        entity_docs = scratch.save(_documents_with_entities(docs, policy.detectors))
        redactions_df = _decide_redactions(
            scratch.save(find_risky_forms(entity_docs, counts_df, estimator, scratch))
        )
        terms_df = entity_docs.select(
            "row_key", "group", explode("forms").alias("term")
        )
        return materialize(
            skew_join(terms_df, redactions_df, ["group", "term"], spread_by=["row_key"])
            .groupBy("row_key")
            .agg(sort_array(collect_set(struct("term", "remove"))).alias("terms"))
        )


def _documents_with_entities(
    docs: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return each row's distinct ``entities``, their hash as ``group``, and the row's ``forms``.

    Rows without entities are dropped. A form is a term or its generalized prefix.
    """

    def build_entity_rows(entities: Column) -> Column:
        group = unhex(md5(to_json(entities))).alias("group")
        forms = let(_extract_terms(_text_or_empty()), _with_generalized_terms).alias(
            "forms"
        )
        row = struct(entities.alias("entities"), group, forms)
        return when(size(entities) > 0, array(row))

    spans = find_identifier_spans(_text_or_empty(), detectors)
    entity_keys = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["entity"])
    )
    return docs.select(
        row_key(),
        inline(let(sort_array(array_distinct(entity_keys)), build_entity_rows)),
    )


def _decide_redactions(risks_df: DataFrame) -> DataFrame:
    """Return revealing terms per group, setting ``remove`` if the stem reveals the same entity."""
    is_stem = col("form").endswith("*")
    join_keys = ["group", "with_entity", "entity", "form"]
    entity_or_wildcard = explode(array("entity", lit(ANY_ENTITY)))
    stems_df = (
        risks_df.where(is_stem)
        .withColumn("entity", entity_or_wildcard)
        .groupBy(*join_keys)
        .count()
    )
    stem_columns = {"term": col("form"), "form": _generalize_term(col("form"))}
    terms_df = risks_df.where(~is_stem).withColumns(stem_columns)
    joined_df = skew_join(terms_df, stems_df, join_keys, "left", spread_by=["term"])
    return joined_df.groupBy("group", "term").agg((count("count") > 0).alias("remove"))


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _extract_terms(text: Column) -> Column:
    tokens = array_distinct(regexp_extract_all(text, lit(_TERM_PATTERN), 0))
    return transform(tokens, lambda token: lower(token))


def _with_generalized_terms(terms: Column) -> Column:
    return array_union(terms, transform(terms, _generalize_term))


def _generalize_term(term: Column) -> Column:
    """Truncate the term to a short prefix, at most half its length, and append ``*``."""
    prefix_length = least(shiftright(length(term), 1), lit(_STEM_LENGTH))
    return concat(substring(term, 1, prefix_length), lit("*"))


def _build_span(
    bounds: Column, rank: Column, kind: Column, replacement: Column | None = None
) -> Column:
    mask = concat(lit("["), upper(kind), lit("]"))
    return struct(
        bounds["start"].alias("start"),
        rank.alias("rank"),
        bounds["end"].alias("end"),
        kind.alias("kind"),
        (mask if replacement is None else replacement).alias("replacement"),
    )


def _find_term_spans(text: Column, terms: Column, rank: int) -> Column:
    def match_to_span(match: Column) -> Column:
        removed = _build_span(match, lit(rank), lit("removed"))
        generalized = _build_span(
            match, lit(rank), lit("generalized"), _generalize_term(match["value"])
        )
        should_remove = let(
            lower(match["value"]), lambda term: _should_redact(terms, term)
        )
        return let(
            should_remove,
            lambda remove: when(remove, removed).when(~remove, generalized),
        )

    return array_compact(transform(matches(text, _TERM_PATTERN), match_to_span))


def _should_redact(terms: Column, term: Column) -> Column:
    """Look up the term's ``remove`` flag in the sorted ``terms``, returning null if it is absent.

    Uses binary search because Spark map lookups are linear scans.
    """

    def search_step(index: Column, level: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), level - 1)
        return when(get(terms, next_index)["term"] <= term, next_index).otherwise(index)

    levels = reverse(one_based_range(length(F.bin(size(terms)))))
    candidate = get(terms, aggregate(levels, lit(0), search_step))
    return let(candidate, lambda entry: when(entry["term"] == term, entry["remove"]))


def _drop_covered_spans(spans: Column, rank: int) -> Column:
    """Drop spans of the given ``rank`` that lie within an earlier span. Input must be sorted."""

    def filter_spans(sorted_spans: Column, running_max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            prev_max_end = coalesce(get(running_max_ends, index - 1), lit(0))
            return (span["rank"] != rank) | (span["end"] > prev_max_end)

        return F.filter(sorted_spans, should_keep)

    return let(
        spans,
        lambda arr: let(prefix_scan(arr["end"], greatest), partial(filter_spans, arr)),
    )
