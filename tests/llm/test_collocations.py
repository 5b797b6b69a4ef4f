"""Test stripe-based collocation counts, scores and ranks against a brute-force reference."""

import random
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, format_string, lit

from tallyhouse.llm import collocations, stripes
from tallyhouse.llm.collocations import MiningConfig, score_phrases, top_phrases
from tallyhouse.llm.records import Buckets
from tallyhouse.plans.checkpoints import materialize
from tests.llm import brute_force
from tests.llm.samples import documents
from tests.support import collect_multiset, create_df, rows

LABELLED_SCHEMA = "lang string, text string"


def get_top_collocations(docs, k, mining):
    candidates = brute_force.find_collocations(
        docs, mining.max_words, mining.min_count, mining.subsumed_percent
    )
    by_language = groupby(
        (row for row in candidates if not row[-1]), lambda row: row[0]
    )
    return [
        (lang, rank, *row[1:-1])
        for lang, group in by_language
        for rank, row in enumerate(islice(group, k), 1)
    ]


def generate_labelled_docs(seed, count):
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "c",
        "new york",
        "New York city",
        "é",
        "É",
        "￿",
        "😀",
        "x\xa0y",
    ]
    separators = [*"      \t.,;:!?\n\x0b\x0c\r", "  ", " - "]

    def random_text(length):
        sampled = (rng.choice([*words, f"w{rng.randrange(99)}"]) for _ in range(length))
        return "".join(word + rng.choice(separators) for word in sampled)

    return [
        (rng.choice(["en", "de", "und", None, ""]), random_text(n))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(
            4, 2, 30, shard_size=5, filter_bytes=8, bucket_bytes=5_000, fanout=4
        ),
    ],
    ids=["usual", "long_phrases_many_shards_a_full_filter_and_two_shuffles"],
)
def test_candidate_counts_match_brute_force(spark, as_if_huge, mining):
    docs = generate_labelled_docs(1, 150)
    expected = brute_force.find_collocations(
        docs, mining.max_words, mining.min_count, mining.subsumed_percent
    )
    assert {row[-1] for row in expected} == {True, False}
    assert collect_multiset(
        score_phrases(create_df(spark, LABELLED_SCHEMA, *docs).repartition(5), mining)
    ) == collect_multiset(expected)


def test_breaks_ties_by_earliest_split_then_frequency_then_byte_order(spark):
    pairs = ["￿ 1", "😀 2", "z 3", "y 4", "y 4"]
    docs = [
        ("x", f"{'. '.join(pairs)}. a a a a a"),
        ("y", "p q r. p. r. u v. u v w"),
    ] * 10
    expected = get_top_collocations(docs, 3, MiningConfig())
    assert [row[2] for row in expected[:3]] == ["y 4", "z 3", "￿ 1"]
    assert [row[2:6] for row in expected[3:]] == [
        ("p q r", 10, 20, 10),
        ("u v w", 10, 20, 10),
    ]
    assert collect_multiset(
        top_phrases(create_df(spark, LABELLED_SCHEMA, *docs), 3)
    ) == collect_multiset(expected)


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(10**15, 10**15, 10**15 + 1), (3 * 10**12, 9 * 10**15, 10**13), (7, 7, 7)]
    actual = create_df(spark, "a long, l long, r long", *counts).select(
        expr(collocations._SCORE_EXPR)
    )
    assert rows(actual) == [
        (10**6 * a * a // (left * right),) for a, left, right in counts
    ]


def test_skewed_prefix_is_split_into_balanced_shards(spark):
    text = format_string("the w%d v%d", col("id") % 3_000, "id")
    texts = spark.range(30_000).select(lit("en").alias("lang"), text.alias("text"))
    buckets = stripes.plan_stripe_buckets(texts, bucket_bytes=2_000, fanout=512)
    words = stripes.extract_frequent_phrases(
        stripes.build_merged_stripes(texts, None, 10, buckets)
    )
    hints = stripes.PrefixHints.of(
        materialize(words), 1, shard_size=1_000, filter_bytes=1 << 20
    )
    shards = (
        stripes.build_merged_stripes(texts, hints, 10, buckets)
        .where("prefix = 'the'")
        .collect()
    )
    sizes = [len(shard.next_words) for shard in shards]
    assert (sum(sizes), sum(shard.total for shard in shards)) == (3_000, 30_000)
    assert len(sizes) > 24 and max(sizes) < 350


@pytest.mark.parametrize("fanout", [512, 4])
def test_each_bucket_has_one_unigram_stripe_per_language(spark, fanout):
    text = format_string("w%d", "id")
    texts = spark.range(8_000).select(lit("en").alias("lang"), text.alias("text"))
    buckets = stripes.plan_stripe_buckets(texts, bucket_bytes=2_000, fanout=fanout)
    totals = [
        stripe.total
        for stripe in stripes.build_merged_stripes(texts, None, 1, buckets).collect()
    ]
    assert (len(totals), sum(totals)) == (buckets.count, 8_000)
    assert max(totals) < 1.5 * min(totals)


@pytest.mark.parametrize(
    ("count", "shuffles"), [(64, 1), (65, 2), (4_096, 2), (4_097, 3)]
)
def test_first_shuffle_uses_most_of_the_fanout(count, shuffles):
    batch = pa.record_batch({"slot": np.arange(100_000)})
    buckets = Buckets({"stripes": batch.schema}, count, fanout=64)
    assert 32 < len(buckets.pack({"stripes": batch})["bucket"]) <= 64
    assert buckets.shuffles == shuffles


def test_prunes_frequent_prefixes_without_frequent_extensions(spark):
    docs = [("en", f"new york. alone. before rare{n}") for n in range(10)]
    texts = create_df(spark, LABELLED_SCHEMA, *docs)
    buckets = stripes.plan_stripe_buckets(texts, bucket_bytes=2_000, fanout=512)
    words = stripes.extract_frequent_phrases(
        stripes.build_merged_stripes(texts, None, 10, buckets)
    )
    hints = stripes.PrefixHints.of(
        materialize(words), 1, shard_size=1_000, filter_bytes=1 << 20
    )
    emitted = stripes.build_merged_stripes(texts, hints, 10, buckets).select(
        "prefix", "next_words"
    )
    assert rows(emitted) == [("new", {"york": 10})]


def test_counts_subphrases_at_segment_ends_and_in_duplicate_and_unlabelled_rows(spark):
    docs = [
        (None, "p q r"),
        (None, "p q. q r. r"),
        (None, None),
        ("en", "p. q"),
        ("en", ""),
    ] * 10
    docs += [("und", f"p q rare{n}") for n in range(5)]
    expected = brute_force.find_collocations(docs, 3, 10, 50)
    assert ("und", "p q r", 10, 25, 30) in [row[:5] for row in expected]
    assert collect_multiset(
        score_phrases(create_df(spark, LABELLED_SCHEMA, *docs))
    ) == collect_multiset(expected)


def test_prefixes_with_hash_collisions_are_not_merged():
    counters = [[("x", 6)], [("x", 7), ("", 20)], [("x", 5), ("y", 1)]]
    partial = {
        "slot": np.zeros(3, np.int64),
        "lang": ["en"] * 3,
        "prefix": ["a", "b", "a"],
    }
    partial["next_words"] = pa.array(counters, pa.map_(pa.string(), pa.int64()))
    merged = stripes._merged(pa.record_batch(partial), min_count=10)
    actual = [tuple(row.values())[2:] for row in pa.table(merged).to_pylist()]
    assert actual == [("a", 12, [("x", 11)]), ("b", 27, [])]


def test_handles_edge_case_rows(spark, odd_rows):
    clashing_columns = dict.fromkeys(
        ["phrase", "prefix", "a", "n", "rank"], lit("extra")
    )
    actual = top_phrases(documents(spark, odd_rows).withColumns(clashing_columns), 40)
    assert collect_multiset(actual) == collect_multiset(
        get_top_collocations([(None, text) for _, text in odd_rows], 40, MiningConfig())
    )


def test_texts_without_words_yield_no_phrases(spark):
    assert (
        rows(
            top_phrases(
                create_df(
                    spark, LABELLED_SCHEMA, ("en", None), ("en", ""), (None, "?!")
                )
            )
        )
        == []
    )
