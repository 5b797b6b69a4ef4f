"""Test that the similarity join's filters retain every link found by an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from tests.llm import brute_force
from tests.llm.samples import documents, replace_random_words, generate_text
from tests.support import collect_multiset, rows


def assert_equals_brute_force(spark, docs, config, count_links=True):
    shingle_size = config.shingle_words
    min_percent = config.min_percent
    expected = brute_force.find_similarity_components(docs, shingle_size, min_percent)
    actual = cluster_near_duplicates(documents(spark, docs), config, count_links)
    assert collect_multiset(actual) == collect_multiset(
        [row if count_links else row[:-1] for row in expected]
    )
    return expected


@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_variants_chains_and_boilerplate_across_blocks(
    spark, as_if_huge, count_links
):
    variants = [
        replace_random_words(generate_text(1, 150), n, n % 5) for n in range(60)
    ]
    chain = [
        " ".join(f"w{word}" for word in range(start, start + 100))
        for start in range(0, 90, 6)
    ]
    with_boilerplate = [
        f"{generate_text(2, 40)} {generate_text(n, 5 + n % 30)}"
        for n in range(100, 160)
    ]
    texts = [*variants, *chain, *with_boilerplate, "A b", "a\tB", "É", "é"]
    random.Random(0).shuffle(texts)
    expected = assert_equals_brute_force(
        spark,
        list(enumerate(texts)),
        SimilarityConfig(4, 85, block_sets=8),
        count_links,
    )
    assert len({row[2] for row in expected if texts[row[0]] in chain}) == 1


@pytest.mark.parametrize(
    ("percent", "count_links"), [(50, True), (60, False), (100, True)]
)
def test_handles_small_sets_at_similarity_threshold(spark, percent, count_links):
    rng = random.Random(percent)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 7)))
        for _ in range(150)
    ]
    config = SimilarityConfig(1, percent, orders=6, block_sets=5)
    assert_equals_brute_force(spark, list(enumerate(texts)), config, count_links)


@pytest.fixture
def visited(monkeypatch):
    """Record the number of cross-block probes in each run."""
    counts, original_visits = [], jaccard_join.visits

    def spy_visits(*args):
        probes_df = original_visits(*args)
        counts.append(probes_df.count())
        return probes_df

    monkeypatch.setattr(jaccard_join, "visits", spy_visits)
    return counts


def generate_templated_docs(count, choices):
    """Generate documents from a 200-word template with ten slots of ``choices`` values each."""
    rng = random.Random(choices)
    words = [f"w{n}" for n in range(200)]
    texts = []
    for _ in range(count):
        words[10::20] = [f"v{rng.randrange(choices)}" for _ in range(10)]
        texts.append(" ".join(words))
    return list(enumerate(texts))


@pytest.mark.parametrize("count_links", [False, True])
def test_probes_for_templated_docs_are_bounded_by_link_count(
    spark, visited, count_links
):
    docs = generate_templated_docs(700, choices=6)
    expected = assert_equals_brute_force(
        spark, docs, SimilarityConfig(4, 85), count_links
    )
    n_links = sum(row[3] for row in expected)
    assert 0 < n_links and visited[0] < 10 * n_links


def test_dissimilar_templated_docs_need_few_cross_block_probes(spark, visited):
    docs = documents(spark, generate_templated_docs(8_000, choices=30))
    clusters = cluster_near_duplicates(docs, SimilarityConfig(4, 85))
    assert clusters.where("doc_id != component_id").count() < 5 and visited[0] < 100


def test_large_near_duplicate_cluster_needs_no_cross_block_probes(spark, visited):
    docs = spark.range(20_000).select(
        col("id").alias("doc_id"),
        concat_ws(" ", lit(generate_text(1)), "id").alias("text"),
    )
    assert rows(cluster_near_duplicates(docs).groupBy("component_id").count()) == [
        (0, 20_000)
    ]
    assert visited == [0]


def test_handles_edge_case_rows(spark, odd_rows):
    assert_equals_brute_force(spark, odd_rows, SimilarityConfig())


def test_additional_orderings_reduce_candidate_verifications(monkeypatch):
    rng = np.random.default_rng(1)
    verified_counts = []
    original_overlaps = jaccard_join._overlaps
    sets = [np.sort(rng.choice(100, 20, replace=False)) for _ in range(60)]
    constant_columns = {
        "n_shingles": 20,
        "copies": 1,
        "prefix": 5,
        "block": 0,
        "host": 0,
        "centre": 0,
    }
    block_table = pa.table(
        {"set_id": range(60), "shingles": sets}
        | {k: [v] * 60 for k, v in constant_columns.items()}
    )
    for orders in (1, 2, 3):
        sizes = []
        monkeypatch.setattr(
            jaccard_join,
            "_overlaps",
            lambda *args: sizes.append(len(args[1])) or original_overlaps(*args),
        )
        jaccard_join._link_blocks(SimilarityConfig(orders=orders), block_table)
        verified_counts.append(sizes[-1])
    assert verified_counts[0] > verified_counts[1] > verified_counts[2]
