"""Graph algorithms on DataFrames of vertices (``id``) and distinct edges (``src``, ``dst``).

Each iteration is checkpointed to shared storage, so an executor failure loses at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    sha2,
    sort_array,
    to_json,
    xxhash64,
)

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.groups import (
    with_row_number,
    repeat_rows,
    top_k_per_group,
    with_group_aggregates,
)
from tallyhouse.operators.joins import CachedSaltedJoin, grid_join, skew_join
from tallyhouse.plans.checkpoints import (
    ScratchSpace,
    leaves_only_its_result,
    materialize,
)
from tallyhouse.plans.hot_keys import find_join_hot_keys, top_keys_by_pair_count

# Most pointer chains end within this many hops. The rest are merged in a later iteration.
_POINTER_HOPS = 4
# Using a hub's ranking for a source costs about as much per rank as enumerating this many paths.
_HUB_COST_PER_RANK = 8
# With more hubs, few sources would share a hub set. Paths through any remaining hubs are
# enumerated, with parallelism scaled to the path count.
_MAX_HUBS = 64


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with its undirected ``component`` (lowest id) and that component's ``size``.

    Uses Boruvka contraction with hashes as weights. Each iteration merges every vertex with some of
    its neighbours and keeps only the edges between different merged vertices. This shrinks any
    graph by a constant factor, so even a long path takes a logarithmic number of iterations.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges, merges = scratch.save(_to_undirected(edges)), []
        while not edges.isEmpty():
            pointers = scratch.save(_min_hash_neighbours(edges, seed=len(merges)))
            merges.append(scratch.save(_find_roots(pointers)))
            edges = scratch.save(_to_undirected(_contract_edges(edges, merges[-1])))

        # Resolve roots backwards from the last (smallest) merge so that each merge is read once.
        *earlier_merges, roots = (
            vertices.select("id", col("id").alias("target")),
            *merges,
        )
        for merge in reversed(earlier_merges):
            joined = _with_next_target(merge, roots, probe=merge)
            roots = joined.select("id", coalesce("next", "target").alias("target"))
        roots = materialize(roots)
    aggregates = {"component": F.min("id"), "size": count("*")}
    return with_group_aggregates(roots, ["target"], ["id"], **aggregates).drop("target")


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.where(col("src") != col("dst")).select(*endpoints).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``id`` that has an edge to a ``target``: its neighbour with the lowest hash."""
    symmetric_edges = edges.toDF("id", "target").unionByName(edges.toDF("target", "id"))
    min_neighbour = min_by("target", xxhash64(lit(seed), "target"))
    return symmetric_edges.groupBy("id").agg(min_neighbour.alias("target"))


def _find_roots(pointers: DataFrame) -> DataFrame:
    """Follow pointer chains. Most quickly reach a two-vertex cycle, whose lower id is the root."""
    mapping = pointers
    for hop in range(1, _POINTER_HOPS + 1):
        joined = _with_next_target(mapping, pointers, probe=pointers)
        target = col("next") if hop < _POINTER_HOPS else least("next", "target")
        mapping = joined.select("id", target.alias("target"))
    return mapping


def _with_next_target(
    mapping: DataFrame, pointers: DataFrame, probe: DataFrame
) -> DataFrame:
    next_targets = pointers.toDF("target", "next")
    return skew_join(
        mapping, next_targets, ["target"], "left", spread_by=["id"], probe=probe
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    remapped = edges
    for endpoint in edges.columns:
        new_endpoints = roots.toDF(endpoint, f"new_{endpoint}")
        remapped = skew_join(
            remapped, new_endpoints, [endpoint], spread_by=edges.columns, probe=edges
        )
    return remapped.select("new_src", "new_dst").toDF("src", "dst")


def page_rank(
    vertices: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each vertex's PageRank ``score``. Every edge endpoint must be in ``vertices``.

    Dangling vertices (no outgoing edges) distribute their score to all vertices, so scores sum to 1.
    A score is therefore the mass ``received`` over edges plus an equal share of the residual mass,
    and each iteration needs one join and one aggregation.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.save(edges.select("src", "dst"))
        links = with_group_aggregates(
            edges, ["src"], ["dst"], share=damping / count("*")
        )
        vertex_count = max(vertices.count(), 1)
        contributions = vertices.select("id", lit(0.0).alias("received")).limit(0)
        score = lit(1 / vertex_count)
        with CachedSaltedJoin(
            scratch.save(links), ["src"], spread_by=["dst"]
        ) as out_edges:
            for _ in range(iterations):
                contributions = scratch.save(
                    out_edges.left_join(contributions.withColumnRenamed("id", "src"))
                    .groupBy(col("dst").alias("id"))
                    .agg(F.sum(score * col("share")).alias("received"))
                )
                residual_mass = (
                    1 - contributions.agg(zero_if_null(F.sum("received"))).scalar()
                )
                score = zero_if_null("received") + residual_mass / vertex_count
        return materialize(
            vertices.join(contributions, "id", "left").select(
                "id", score.alias("score")
            )
        )


@leaves_only_its_result
def second_degree_top_k(edges: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` second-degree ``dst`` for each ``src``, by number of two-hop ``paths``.

    The source itself and its direct out-neighbours are excluded. Ties go to the lower id, and
    ``place`` holds the rank. Paths through a hub (a vertex with very high out-degree) are counted
    exactly without being enumerated for every source.
    """
    edges = materialize(edges.select("src", "dst"))
    first_hops = edges.toDF("src", "via")
    second_hops = edges.toDF("via", "dst")
    hubs = _find_hubs(edges, k)
    via_hub = col("via").isin(hubs)
    walks = two_step_walks(first_hops.where(~via_hub), second_hops.where(~via_hub))
    paths = walks.groupBy("src", "dst").agg(count("*").alias("paths"))
    if hubs:
        paths = _with_hub_paths(paths, first_hops.where(via_hub), edges, k)
    candidates = paths.where(col("src") != col("dst")).join(
        edges, ["src", "dst"], "left_anti"
    )
    return top_k_per_group(candidates, ["src"], [desc("paths"), "dst"], k)


def two_step_walks(first_hops: DataFrame, second_hops: DataFrame) -> DataFrame:
    """Enumerate all ``src`` -> ``via`` -> ``dst`` walks, splitting hot keys on both join sides."""
    hot_keys = find_join_hot_keys(first_hops, second_hops, ["via"])
    return grid_join(first_hops, second_hops, ["via"], hot=hot_keys)


def _find_hubs(edges: DataFrame, k: int) -> list:
    """Find vertices with so many paths through them that ranking once is cheaper than enumerating."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "via"))
    out_degree, in_degree = (
        count_if(col("end") == pos).cast("double") for pos in (0, 1)
    )
    paths_saved = in_degree * greatest(out_degree - _HUB_COST_PER_RANK * k, lit(0))
    return top_keys_by_pair_count(endpoints, "via", _MAX_HUBS, paths_saved)


def _with_hub_paths(
    paths: DataFrame, edges_to_hubs: DataFrame, edges: DataFrame, k: int
) -> DataFrame:
    """Add path counts through hubs for every vertex that could be in a source's top ``k``.

    Sources with edges to the same hubs share one ranking of those hubs' destinations. A vertex
    reached only through hubs can qualify only from the top of that ranking: the first ``k`` ranks,
    plus one for each excluded vertex (the source and its direct out-neighbours).
    """
    sources = _assign_hub_sets(edges_to_hubs)
    representatives = sources.where(col("src") == col("hub_set"))
    hub_set_members = edges_to_hubs.join(representatives, "src").select(
        "hub_set", "via"
    )
    hub_paths = materialize(
        skew_join(edges.toDF("via", "dst"), hub_set_members, ["via"], spread_by=["dst"])
        .groupBy("hub_set", "dst")
        .agg(count("*").alias("hub_paths"))
    )
    candidates = (
        paths.unionByName(
            _top_hub_candidates(sources, hub_paths, edges, k).withColumn(
                "paths", lit(0)
            )
        )
        .groupBy("src", "dst")
        .agg(F.sum("paths").alias("paths"))
    )
    with_hub_set = materialize(
        skew_join(candidates, sources, ["src"], "left", spread_by=["dst"], probe=edges)
    )
    joined = skew_join(
        with_hub_set, hub_paths, ["hub_set", "dst"], "left", spread_by=["src"]
    )
    return joined.select(
        "src", "dst", (col("paths") + zero_if_null("hub_paths")).alias("paths")
    )


def _assign_hub_sets(edges_to_hubs: DataFrame) -> DataFrame:
    """Assign each source a ``hub_set`` id: the lowest source with edges to exactly the same hubs."""
    digest = sha2(to_json(sort_array(collect_list("via"))), 256).alias("digest")
    digests = edges_to_hubs.groupBy("src").agg(digest)
    with_hub_set = with_group_aggregates(
        digests, ["digest"], ["src"], hub_set=F.min("src")
    )
    return materialize(with_hub_set.drop("digest"))


def _top_hub_candidates(
    sources: DataFrame, hub_paths: DataFrame, edges: DataFrame, k: int
) -> DataFrame:
    """For each ``src``, return enough of its hub set's top ``dst`` to leave ``k`` after exclusions."""
    scored = hub_paths.select("hub_set", (-col("hub_paths")).alias("deficit"), "dst")
    ranking = with_row_number(scored, ["hub_set"], ["deficit", "dst"], "rank")
    rank_limits = edges.groupBy("src").agg((count("*") + 1 + k).alias("rank"))
    source_ranks = materialize(repeat_rows(sources.join(rank_limits, "src"), "rank"))
    return skew_join(
        source_ranks, ranking, ["hub_set", "rank"], spread_by=["src"]
    ).select("src", "dst")
