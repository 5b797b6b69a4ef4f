"""Tests that the optimized pair and graph operators match brute-force results."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import array, col, explode, lit

from tallyhouse.operators.graph import (
    connected_components,
    page_rank,
    second_degree_top_k,
    two_step_walks,
)
from tallyhouse.operators.pairs import co_occurrences
from tallyhouse.operators.similarity import similar_sets
from tallyhouse.plans.checkpoints import materialize
from tallyhouse.session import settings
from tests.support import (
    collect_multiset,
    create_df,
    largest_partition_share,
    physical_plan,
    rows,
)

EDGES_SCHEMA = "src long, dst long"


def create_memberships_df(spark, elements_by_owner):
    memberships = [
        (owner, element)
        for owner, elements in elements_by_owner.items()
        for element in elements
    ]
    return create_df(spark, "owner long, element long", *memberships)


@pytest.mark.parametrize("min_shared", [1, 3])
def test_co_occurrences_counts_all_pairs_in_large_groups(spark, as_if_huge, min_shared):
    rng = random.Random(min_shared)
    sizes = [30, 28, 25, 20, *(rng.randint(1, 6) for _ in range(25))]
    items_by_group = {
        group: rng.sample(range(30), size) for group, size in enumerate(sizes)
    }
    pair_counts, product_sums = Counter(), Counter()
    for group, items in items_by_group.items():
        for a, b in combinations(sorted(items), 2):
            pair_counts[a, b] += 1
            product_sums[a, b] += (group + a) * (group + b)

    value = col("owner") + col("element")
    sums = {"product": lambda a, b: a * b}
    result_df = co_occurrences(
        create_memberships_df(spark, items_by_group),
        "owner",
        "element",
        min_shared,
        value,
        sums,
    )
    expected = [
        (*pair, n, product_sums[pair])
        for pair, n in pair_counts.items()
        if n >= min_shared
    ]
    assert collect_multiset(result_df.drop("groups_a", "groups_b")) == collect_multiset(
        expected
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_co_occurrences_preserves_pair_order_for_rare_and_frequent_items(
    spark, as_if_huge, min_shared
):
    rng = random.Random(min_shared)
    sizes = [40, 38, 35, 30, *(rng.randint(0, 4) for _ in range(200))]
    items_by_group = {
        group: {*rng.sample(range(40), size), *rng.sample([0, 20, 39], 2)}
        for group, size in enumerate(sizes)
    }
    item_counts = Counter(item for items in items_by_group.values() for item in items)
    pair_counts, weighted_diffs = Counter(), Counter()
    for group, items in items_by_group.items():
        for a, b in combinations(sorted(items), 2):
            pair_counts[a, b] += 1
            weighted_diffs[a, b] += 2 * (group + a) - (group + b)

    value = col("owner") + col("element")
    sums = {"lead": lambda a, b: 2 * a - b}
    result_df = co_occurrences(
        create_memberships_df(spark, items_by_group),
        "owner",
        "element",
        min_shared,
        value,
        sums,
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], weighted_diffs[a, b])
        for (a, b), n in pair_counts.items()
    ]
    assert collect_multiset(result_df) == collect_multiset(
        [pair for pair in expected if pair[2] >= min_shared]
    )


def test_rare_item_pairs_are_shuffled_once_without_aggregate_columns(spark):
    memberships_df = create_memberships_df(spark, {1: range(400), 2: range(400)})
    sums = {"product": lambda a, b: a * b}
    result_df = co_occurrences(
        memberships_df, "owner", "element", 2, col("owner"), sums
    )
    plan = re.sub(r"#\d+L?", "", physical_plan(result_df.drop("groups_a", "groups_b")))
    shuffled_columns = re.findall(
        r"Exchange hashpartitioning\((?:item_a, \d|rarer).*\n.*?\[(.*)\]", plan
    )
    assert shuffled_columns == ["item_a, a, item_b, b"]


def test_co_occurrences_avoids_pair_explosion_with_two_oversized_groups(spark):
    memberships_df = create_memberships_df(spark, {1: [5, 6]})
    for group, size in {2: 500_000, 3: 60_000}.items():
        memberships_df = memberships_df.union(
            spark.range(size).select(lit(group), "id")
        )
    assert rows(co_occurrences(memberships_df, "owner", "element", 3)) == [
        (5, 6, 3, 3, 3)
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "1"])
def test_similar_sets_finds_all_pairs_at_or_above_jaccard_threshold(
    spark, as_if_huge, threshold
):
    rng = random.Random(5)
    base_sets = [set(rng.sample(range(90), size)) for size in (2, 4, 5, 8, 20, 70)]
    edits = [set(rng.sample(range(99), rng.randint(0, 3))) for _ in range(50)]
    sets = {
        owner: (rng.choice(base_sets) ^ edit) | {-1} for owner, edit in enumerate(edits)
    }
    sets |= {50: {100, 101, 102}, 51: {100, 101, 102, 103, 104}}
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations([owner for owner in sets if len(sets[owner]) >= 3], 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        >= Fraction(threshold)
    ]
    result_df = similar_sets(
        create_memberships_df(spark, sets),
        "owner",
        "element",
        float(threshold),
        min_size=3,
    )
    assert expected and collect_multiset(result_df) == collect_multiset(expected)


def test_element_shared_by_all_sets_generates_no_candidate_pairs(spark):
    owner = col("id")
    elements = array(lit(-1), *(owner * 3 + offset for offset in range(4)))
    memberships_df = spark.range(100_000).select(
        owner, explode(elements).alias("element")
    )
    assert rows(similar_sets(memberships_df, "id", "element", 0.6)) == []


def test_connected_components_handles_long_path_star_and_isolated_vertex(spark):
    path = random.Random(7).sample(range(1000), 1000)
    star_edges = [(leaf, 2005) for leaf in range(2000, 2050)]
    vertices_df = create_df(
        spark,
        "id long",
        *((vertex_id,) for vertex_id in [*path, *range(2000, 2050), -4]),
    )
    components_df = connected_components(
        vertices_df, create_df(spark, EDGES_SCHEMA, *pairwise(path), *star_edges)
    )
    expected = Counter({(0, 1000): 1000, (2000, 50): 50, (-4, 1): 1})
    assert collect_multiset(components_df.select("component", "size")) == expected


def test_page_rank_redistributes_dangling_vertex_scores(spark):
    edges = [(0, 1), (0, 2), (1, 2), (3, 0)]
    out_degrees = Counter(src for src, _ in edges)
    scores = dict.fromkeys(range(5), 0.2)
    for _ in range(3):
        dangling_mass = sum(
            score for vertex, score in scores.items() if not out_degrees[vertex]
        )
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degrees[src]
        scores = {
            vertex: 0.03 + 0.85 * (contributions[vertex] + dangling_mass / 5)
            for vertex in scores
        }
    result_df = page_rank(
        spark.range(5), create_df(spark, EDGES_SCHEMA, *edges), iterations=3
    )
    assert dict(rows(result_df)) == pytest.approx(scores)


@pytest.mark.parametrize(
    "hubs", [[78, 60, 45], [40] * 70], ids=["few", "more_than_are_ranked"]
)
def test_second_degree_top_k_matches_brute_force_with_multiple_hubs(
    spark, as_if_huge, hubs
):
    rng = random.Random(9)
    out_degrees = [*hubs, *(rng.randint(0, 3) for _ in range(80 - len(hubs)))]
    adjacency = {
        src: set(rng.sample(range(80), degree))
        for src, degree in enumerate(out_degrees)
    }
    adjacency = {
        src: (dsts | set(rng.sample(range(5), 2))) - {src}
        for src, dsts in adjacency.items()
    }
    expected = []
    for src, neighbors in adjacency.items():
        path_counts = Counter(
            dst for via in neighbors for dst in adjacency[via] - neighbors - {src}
        )
        top_k = sorted(path_counts, key=lambda dst: (-path_counts[dst], dst))[:3]
        expected += [
            (src, dst, path_counts[dst], rank) for rank, dst in enumerate(top_k, 1)
        ]
    assert collect_multiset(
        second_degree_top_k(
            create_memberships_df(spark, adjacency).toDF("src", "dst"), 3
        )
    ) == collect_multiset(expected)


def test_second_degree_top_k_avoids_join_explosion_on_bidirectional_hub(spark):
    followers_df = spark.range(1, 50_001)
    hub = lit(0).cast("long")
    edges_df = (
        followers_df.select("id", hub)
        .union(followers_df.select(hub, "id"))
        .toDF("src", "dst")
    )
    suggestion_counts_df = second_degree_top_k(edges_df, 2).groupBy("dst").count()
    assert collect_multiset(suggestion_counts_df) == collect_multiset(
        [(1, 49_999), (2, 49_999), (3, 2)]
    )


def test_two_step_walks_distributes_high_degree_vertex_across_partitions(spark):
    via = lit(0).alias("via")
    followers_df = materialize(spark.range(4_000).select(col("id").alias("src"), via))
    followees_df = materialize(spark.range(5_000).select(via, col("id").alias("dst")))
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_partition_share(two_step_walks(followers_df, followees_df)) < 0.2
