"""Test that feature selection matches a reference loop and that similarity tracks text overlap."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import digests
from tallyhouse.llm.digests import CONTEST_WINDOWS, FEATURE_BYTES, MAX_ENTROPY, MIN_WINS
from tallyhouse.llm.ragged import utf8_bytes
from tests.llm.brute_force import windows
from tests.llm.samples import documents, generate_text
from tests.support import collect_multiset, create_df, rows


def compute_entropies(text):
    max_bits = FEATURE_BYTES * math.log2(FEATURE_BYTES)
    counts = (
        Counter(window).values() for window in windows(text.encode(), FEATURE_BYTES)
    )
    redundancies = (
        sum(round(n * math.log2(n) * MAX_ENTROPY / max_bits) for n in byte_counts)
        for byte_counts in counts
    )
    return [MAX_ENTROPY - redundancy for redundancy in redundancies]


@pytest.fixture(scope="module")
def rarity(spark):
    return digests.build_entropy_histogram(
        documents(spark, [(n, generate_text(n, 500)) for n in range(30)])
    )


def fingerprint_pairs(spark, histogram, pairs):
    indexed_pairs = ((n, *pair) for n, pair in enumerate(pairs))
    docs = create_df(spark, "doc_id long, text string, other string", *indexed_pairs)
    return digests.with_fingerprints(docs, histogram, other="other").orderBy("doc_id")


def test_entropy_histogram_counts_all_windows(spark):
    texts = [
        generate_text(1, 300, "de"),
        "a" * 40,
        "a" * 40,
        "b" * 31,
        bytes(range(32)).decode(),
        "",
    ]
    histogram = digests.build_entropy_histogram(
        documents(spark, [*enumerate(texts), (9, None)])
    )
    expected = Counter(entropy for text in texts for entropy in compute_entropies(text))
    assert +Counter(dict(enumerate(histogram.windows))) == expected
    assert (expected[0], expected[MAX_ENTROPY]) == (18, 1)


def test_feature_selection_matches_brute_force(rarity):
    rng = random.Random(1)
    texts = [
        generate_text(1, 12_000),
        "",
        "ab" * 90,
        generate_text(2, 9),
        generate_text(3, 200, "ru"),
    ]
    texts += ["".join(rng.choices("ab", k=size)) for size in range(55, 110)]
    encoded = utf8_bytes(pa.array(texts))
    expected = []
    for text, offset in zip(texts, encoded.offsets.tolist(), strict=False):
        ranked = [
            (rarity.windows[entropy], -entropy, pos)
            for pos, entropy in enumerate(compute_entropies(text))
        ]
        wins = Counter(
            min(candidates)[-1] for candidates in windows(ranked, CONTEST_WINDOWS)
        )
        expected += sorted(
            offset + pos for pos, count in wins.items() if count >= MIN_WINS
        )
    assert digests.feature_starts(encoded, rarity).tolist() == expected


@pytest.mark.parametrize("words", [300, 6_000])
def test_similarity_approximates_overlap_ratio(spark, rarity, words):
    text = generate_text(1, words)
    other = generate_text(2, words)
    overlap_ratios = [0, 0.25, 0.5, 0.75, 1]
    split_points = [int(ratio * len(text)) for ratio in overlap_ratios]
    pairs = [(text, text[:pos] + other[pos:]) for pos in split_points]
    scores = [
        row.near_other for row in fingerprint_pairs(spark, rarity, pairs).collect()
    ]
    assert scores == pytest.approx(overlap_ratios, abs=0.12) and scores[0] == 0


def test_matches_reordered_and_shifted_passages_but_not_unrelated_texts(spark, rarity):
    first = generate_text(1, 5_000)
    second = generate_text(2, 5_000)
    related = [
        (first + second, second + first),
        (first, f"{generate_text(3, 300)} {first}"),
    ]
    unrelated = [
        (generate_text(n, 1 + n % 90 * 9), generate_text(1_000 + n, 1 + n % 70 * 40))
        for n in range(300)
    ]
    scores = [
        row.near_other
        for row in fingerprint_pairs(spark, rarity, related + unrelated).collect()
    ]
    assert (
        min(scores[:2]) > 0.85
        and max(scores[2:]) < 0.15
        and np.mean(scores[2:]) < 0.002
    )


def test_detects_partial_overlap_in_short_texts(spark, rarity):
    text, other = generate_text(1), generate_text(2)
    pairs = [
        (text[:size], text[: size // 2] + other[: size // 2])
        for size in range(20, 300, 7)
    ]
    assert all(
        0.1 < row.near_other < 0.8
        for row in fingerprint_pairs(spark, rarity, pairs).collect()
    )


def test_stored_fingerprint_similarity_is_symmetric(spark, rarity):
    pairs = [
        (generate_text(1, 900), generate_text(1, 900)[:2_000]),
        ("short", "short"),
        ("short", "shorn"),
    ]
    stored = fingerprint_pairs(spark, rarity, pairs)
    forward = digests.with_similarity(
        stored, "fingerprint", "other_fingerprint"
    ).collect()
    reverse = digests.with_similarity(
        stored, "other_fingerprint", "fingerprint"
    ).collect()
    assert [row.likeness for row in forward] == [row.near_other for row in forward]
    assert [row.likeness for row in reverse] == [
        pytest.approx(forward[0].likeness),
        1,
        0,
    ]
    null_fingerprints = stored.withColumn("fingerprint", lit(None).cast("string"))
    null_scores = digests.with_similarity(
        null_fingerprints, "fingerprint", "other_fingerprint"
    )
    assert rows(null_scores.select("likeness")) == [(None,)] * 3


def test_fingerprint_depends_only_on_text(spark, rarity, odd_rows):
    docs = documents(spark, odd_rows).withColumn("fingerprint", lit(0))
    results = digests.with_fingerprints(docs, rarity).collect()
    assert collect_multiset([row[:2] for row in results]) == collect_multiset(odd_rows)
    by_text = {row.text or "": row.fingerprint for row in results}
    assert len(set(by_text.values())) == len(by_text)
    reordered = documents(spark, odd_rows[::-1]).coalesce(1)
    for row in results + digests.with_fingerprints(reordered, rarity).collect():
        assert row.fingerprint == by_text[row.text or ""] and row["a.b"] == "extra"


def test_empty_corpus_yields_usable_histogram(spark):
    empty_histogram = digests.build_entropy_histogram(documents(spark, []))
    pairs = [
        (None, ""),
        (generate_text(1, 400), generate_text(1, 400) + generate_text(2, 400)),
    ]
    scores = [
        row.near_other
        for row in fingerprint_pairs(spark, empty_histogram, pairs).collect()
    ]
    assert scores == [1, pytest.approx(2 / 3, abs=0.1)]
