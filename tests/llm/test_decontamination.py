"""Test that winnowing finds the same n-gram overlaps as a brute-force comparison."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import find_overlap
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text
from tests.support import collect_multiset, create_df, physical_plan, plans_of_writes


def assert_equals_brute_force(spark, docs, items, window=10, gram=5):
    benchmark = create_df(spark, "item_id long, text string", *items)
    plans = []
    with plans_of_writes(plans.append):
        result = find_overlap(documents(spark, docs), benchmark, window, gram)
    assert not any(
        "Python" in plan or "Arrow" in plan for plan in [*plans, physical_plan(result)]
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(map(tuple, row.passages)),
            tuple(row.item_ids),
        )
        for row in result.collect()
    ]
    expected = []
    for doc_id, text in docs:
        n_words, hit_positions, item_ids = brute_force.compute_benchmark_overlap(
            text, items, window
        )
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                tuple(brute_force.find_consecutive_runs(hit_positions)),
                tuple(item_ids),
            )
        )
    assert collect_multiset(actual) == collect_multiset(expected)
    return expected


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (7, 2)])
def test_handles_ties_and_near_matches_in_two_word_vocabulary(
    spark, as_if_huge, window, gram
):
    rng = random.Random(window)

    def random_text(n_words):
        return " ".join(rng.choices(["a", "B", "b"], [2, 1, 1], k=n_words))

    items = [
        (n, random_text(n_words))
        for n, n_words in enumerate([5, 6, 8, 9, 10, 11, 14, 20, 20, 9, 12])
    ]
    docs = [(n, random_text(rng.randint(0, 70))) for n in range(200)]
    assert_equals_brute_force(spark, docs, items, window, gram)


def test_ignores_only_ascii_case_and_punctuation_and_requires_full_window(spark):
    quote = "école b c d e f g h i j"
    texts = [
        f"x, {quote.replace('b c', 'B--C')}!",
        quote.upper(),
        quote[:-2],
        f"{quote} {quote}",
    ]
    results = assert_equals_brute_force(spark, list(enumerate(texts)), [(1, quote)])
    assert [n_hit for _, _, n_hit, *_ in results] == [10, 0, 0, 20]


def test_hit_count_stays_bounded_when_items_share_a_prefix(
    spark, as_if_huge, monkeypatch
):
    max_hit_counts = []
    original_hits = decontamination._hits

    def spy_hits(*args):
        hits_df = original_hits(*args)
        max_hit_counts.append(hits_df.agg(F.max(size("hits"))).first()[0])
        return hits_df

    monkeypatch.setattr(decontamination, "_hits", spy_hits)
    items = [
        (n, f"{generate_text(0, 50)} {generate_text(n + 1, 8)}") for n in range(2_000)
    ]
    docs = [
        (1, " ".join(text for _, text in items[:12])),
        (2, items[7][1][-90:]),
        (3, generate_text(-9)),
    ]
    for count in (1, len(items)):
        results = assert_equals_brute_force(spark, docs, items[:count])
    assert len(results[0][-1]) == 2_000 and max_hit_counts[1] <= min(
        1.3 * max_hit_counts[0], results[0][1]
    )


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark, odd_rows):
    excerpt = generate_text(4)[40:160]
    items = [
        (10, excerpt),
        (10, excerpt),
        (9, excerpt),
        (None, generate_text(7)),
        (2, "ONE"),
        (3, "ab ab ab"),
    ]
    assert_equals_brute_force(spark, odd_rows, [*items, (4, None), (5, "?!")])


def test_empty_benchmark_yields_no_overlap(spark):
    assert_equals_brute_force(spark, [(1, generate_text(1))], [])
