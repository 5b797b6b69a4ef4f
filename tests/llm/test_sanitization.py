"""Tests for redacting PII and disclosing terms. All names, addresses and numbers are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm import disclosure
from tallyhouse.llm.identifiers import Detector, find_identifier_spans
from tallyhouse.llm.sanitization import SanitizationPolicy, sanitize
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text
from tests.support import collect_multiset, physical_plan, plans_of_writes, rows

CARD_NUMBER = "4111 1111 1111 1111"


def detect_spans(spark, texts):
    spans_df = documents(spark, list(enumerate(texts))).select(
        find_identifier_spans(col("text"))
    )
    return [
        [(span.kind, span.start, span.end) for span in spans]
        for (spans,) in rows(spans_df)
    ]


def assert_terms_equal_brute_force(spark, texts, threshold):
    result = sanitize(
        documents(spark, list(enumerate(texts))),
        SanitizationPolicy(threshold=threshold),
    )
    actual = [
        [
            (s.kind, s.start, s.end)
            for s in spans
            if s.kind in ("generalized", "removed")
        ]
        for (spans,) in rows(result.orderBy("doc_id").select("spans"))
    ]
    assert actual == brute_force.find_disclosing_spans(texts, threshold)
    return {span[0] for spans in actual for span in spans}


def test_identifier_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"@.-+ ()_0159aZé😀\n",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0000255",
        CARD_NUMBER,
        "+1 (555) 010-99",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3_000)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.999.4.5",
        f"{CARD_NUMBER} 7",
        "+000000000000",
        "000000000000@a.b",
    ]
    expected = list(map(brute_force.identifiers, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert detect_spans(spark, texts) == expected


def test_long_runs_and_many_matches_avoid_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 1_000_000 + " @",
        "1" * 500_000 + ".1",
        "x@y" + ".z" * 200_000,
        "é a@b.c " * 40_000,
    ]
    assert list(map(len, detect_spans(spark, texts))) == [0, 0, 1, 40_000]


def test_term_is_generalized_or_removed_based_on_stem_disclosure_risk(
    spark, as_if_huge
):
    pii_texts = [
        f"😀 Marlowe of Zyxford, the j@example.com {'. ' * 60}MARLOWE {n}"
        for n in range(3)
    ]
    clean_texts = [f"the market of {generate_text(n, 5)}" for n in range(200)]
    docs = documents(spark, list(enumerate(pii_texts + clean_texts)))
    result = sanitize(docs).orderBy("doc_id").collect()
    assert (
        result[0].sanitized_text
        == f"😀 Mar* of [REMOVED], the [EMAIL] {'. ' * 60}MAR* 0"
    )
    spans = [(span.kind, span.start, span.end) for span in result[0].spans]
    assert spans[:3] == [("generalized", 2, 9), ("removed", 13, 20), ("email", 26, 39)]
    assert [row.sanitized_text for row in result[3:]] == clean_texts


def test_threshold_is_a_fraction_of_entity_information_content(spark):
    # In 48 documents the name carries 4 bits. A term with P(name | term) = 0.5 discloses 3 bits.
    texts = [
        *(f"Ada Quill {n} flute" for n in range(3)),
        *["flute"] * 3,
        *["flat"] * 42,
    ]
    docs = documents(spark, list(enumerate(texts)))
    detectors = [Detector.of_names("name", ["ada quill"])]

    def get_sanitized_texts(threshold):
        result = sanitize(docs, SanitizationPolicy(detectors, threshold)).where(
            "doc_id IN (0, 3)"
        )
        return [row.sanitized_text for row in result.orderBy("doc_id").collect()]

    assert get_sanitized_texts(0.74) == ["[NAME] 0 fl*", "flute"]
    assert get_sanitized_texts(0.76) == ["[NAME] 0 flute", "flute"]


def test_single_document_identifier_uses_smoothed_estimate(spark):
    # In 256 documents the email carries 8 bits. A term seen once gives P = 0.5, disclosing 7 bits.
    docs = documents(
        spark, list(enumerate(["the Zyxford j@example.com", *["the rest"] * 255]))
    )

    def get_sanitized_text(**options):
        return (
            sanitize(docs, SanitizationPolicy(**options))
            .where("doc_id = 0")
            .first()
            .sanitized_text
        )

    assert get_sanitized_text() == "the [REMOVED] [EMAIL]"
    assert get_sanitized_text(threshold=0.88) == "the Zyxford [EMAIL]"


def test_terms_are_redacted_regardless_of_distance_from_identifier(spark):
    padding = "the " * 1_000
    texts = [
        f"Quill {padding}quill@example.com",
        "Zyxford 10.0.0.1",
        *[f"10.0.0.1 {padding}Zyxford"] * 4,
    ]
    docs = documents(spark, list(enumerate(texts + ["the rest"] * 200)))
    result = sanitize(docs).where("doc_id < 3").orderBy("doc_id").collect()
    expected = [
        f"[REMOVED] {padding}[EMAIL]",
        "[REMOVED] [IP]",
        f"[IP] {padding}[REMOVED]",
    ]
    assert [row.sanitized_text for row in result] == expected
    assert [span.kind for span in result[0].spans] == ["removed", "email"]


def test_redacts_every_name_in_a_long_contact_list(spark):
    contact_list = " ".join(f"name{n} name{n}@example.com" for n in range(10_000))
    docs = documents(spark, list(enumerate([contact_list] + ["the rest"] * 200)))
    result = sanitize(docs).where("doc_id = 0").first()
    assert result.sanitized_text.split() == ["[REMOVED]", "[EMAIL]"] * 10_000
    assert len(result.spans) == 20_000


@pytest.mark.parametrize("threshold", [0.55, 0.78])
def test_disclosing_terms_match_brute_force(spark, as_if_huge, threshold):
    rng, texts = random.Random(3), []
    for _ in range(400):
        count = rng.choice([0, 0, 1, 2, 6])
        person_ids = [int(rng.paretovariate(0.45)) % 150 for _ in range(count)]
        names = [
            f"{chr(97 + n % 26)}{n % 7}name{n}"
            for n in person_ids
            if rng.random() < 0.7
        ]
        filler_words = [
            f"{chr(97 + n % 26)}{n % 5}word{n}" for n in rng.sample(range(500), 4)
        ]
        texts.append(
            " , ".join([*names, *(f"10.0.{n}.1" for n in person_ids), *filler_words])
        )
    kinds = assert_terms_equal_brute_force(spark, texts + texts[:30], threshold)
    assert kinds == {"generalized", "removed"}


def test_pair_count_scales_linearly_for_contact_list_with_recurring_emails(
    spark, monkeypatch
):
    pair_counts = []
    original_pairs = disclosure._pairs

    def spy_on_pairs(*args):
        pairs_df = original_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    def make_corpus(size):
        contact_list = " ".join(
            f"{n}first {n}last u{n}@example.com" for n in range(size)
        )
        messages = [f"dear {n}last at u{n}@example.com" for n in range(size)]
        return [contact_list, f"{contact_list} revised", *messages, *["the rest"] * 300]

    monkeypatch.setattr(disclosure, "_pairs", spy_on_pairs)
    assert assert_terms_equal_brute_force(spark, make_corpus(500), 0.8)
    assert assert_terms_equal_brute_force(spark, make_corpus(5_000), 0.8)
    assert pair_counts[0] <= 5 * 500 and pair_counts[1] <= 5 * 5_000


def test_duplicates_are_sanitized_and_nested_spans_are_masked_once(spark):
    texts = (
        ["Zyxford 10.0.0.1"] * 5
        + ["﻿x 10.0.0.1@a.b﻿", "+000000000000"]
        + ["plain"] * 50
    )
    result = (
        sanitize(documents(spark, list(enumerate(texts))))
        .select("sanitized_text")
        .distinct()
    )
    assert {*rows(result)} == {
        ("[REMOVED] [IP]",),
        ("﻿* [EMAIL]﻿",),
        ("[PHONE]",),
        ("plain",),
    }


def test_edge_case_rows_are_unchanged_and_plans_have_no_python_udfs(spark, odd_rows):
    plans = []
    with plans_of_writes(plans.append):
        result = sanitize(documents(spark, odd_rows))
    assert not any(
        "Python" in plan or "Arrow" in plan for plan in [*plans, physical_plan(result)]
    )
    expected = [(*row, 0, "extra") for row in odd_rows]
    actual = result.select("doc_id", "sanitized_text", F.size("spans"), "terms")
    assert collect_multiset(actual) == collect_multiset(expected)
