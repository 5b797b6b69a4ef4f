"""Exact Jaccard self-join on word shingles using multiple prefix filtering (Rong et al., 2013).

Under any global ordering of shingles, the prefixes of two similar sets must overlap. Each ordering
therefore gives a filter with no false negatives, and only pairs that pass every filter are
verified. A pair that meets the similarity threshold is a *link*.

1. Deduplicate identical shingle sets.
2. Prune sets whose prefix in hash order has too many shingles that occur in no other set.
3. Group shingles that occur in exactly the same sets into a *bundle*. Sort each set by bundle,
   rarest first, to keep boilerplate out of its prefix. Group likely matches into a *family*, and
   split each family into blocks of bounded size.
4. Within each block, apply the prefix filter for every ordering and verify the remaining pairs.
   Tasks emit only link counts and a spanning forest, never the pairs.
5. Across blocks, apply the filters to compact postings before shuffling any sets; see
   ``jaccard_routes``. Sets that step 4 connected to their family's center need not be compared with
   each other, so the cost stays linear for large clusters of near-duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.llm.corpus import row_key, temp_column_name
from tallyhouse.llm.jaccard_routes import (
    BUNDLE_HASH_BITS,
    as_sets,
    reorder_sets,
    expand_bundles,
    visits,
)
from tallyhouse.llm.ragged import Ragged, run_offsets
from tallyhouse.llm.tasks import Columns, map_groups, with_text_measures
from tallyhouse.llm.words import TokenizedTexts
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.groups import repeat_rows, with_group_aggregates
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import ScratchSpace, materialize
from tallyhouse.plans.sizing import broadcast_if_small, get_shuffle_partitions

# Screening scans this multiple of the prefix length, to get past shared boilerplate.
_SCREENING_DEPTH = 1.6
_WORDS_PER_STEP = 1 << 20
# Minimum sets per block when a family is split across partitions for parallelism.
_MIN_BLOCK_SETS = 48


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard self-join.

    Each shingle has ``shingle_words`` words, and two sets are linked if their Jaccard similarity is
    at least ``min_percent``. The other settings affect only performance: ``orders`` is the number
    of prefix filter orderings, and ``block_sets`` and ``block_shingles`` cap the mean block size.
    """

    shingle_words: int = 5
    min_percent: int = 80
    orders: int = 3
    block_sets: int = 512
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "min_percent must be from 1 to 100, and shingle_words at least 1"
            )

    def slack(self) -> Column:
        """Return how many of a set's ``n_shingles`` can be missing from a matching set."""
        return expr(f"n_shingles * {100 - self.min_percent} div 100")


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the lowest id in the row's connected component. With ``count_links``,
    ``n_links`` counts the other rows linked to this one, including exact duplicates. This requires
    verifying every pair of distinct near-duplicates.

    The threshold is inclusive. Full texts are ASCII-lowercased and split on ASCII whitespace, and
    shingles are compared by 64-bit hash. A text shorter than the shingle size yields one shingle.
    A null or blank text yields none and matches nothing. Each row is a separate document, even if
    its id is null or duplicated. Other input columns are dropped.
    """
    clusters = _cluster_documents(docs, similarity, count_links)
    component = col("leader.doc_id").alias("component_id")
    return clusters.select(
        "doc_id", "n_shingles", component, *(["n_links"] if count_links else [])
    )


def deduplicate_by_similarity(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the lowest-id document of each ``cluster_near_duplicates`` component, unchanged.

    Null ids sort last, and ties are broken by digest. Texts without words are all kept, except that
    rows with the same id and text are always deduplicated.
    """
    key = temp_column_name()
    duplicates = _cluster_documents(docs, similarity).where(
        col("row_key") != col("leader.row_key")
    )
    unique = docs.withColumn(key, row_key()).dropDuplicates([key])
    return unique.join(
        duplicates.select(col("row_key").alias(key)), key, "left_anti"
    ).drop(key)


def shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order."""
    shingles = TokenizedTexts.of(pc.ascii_lower(texts)).shingles(size)
    last_starts = np.maximum(shingles.lengths - size, 0)
    full_shingles = shingles.where(shingles.places <= last_starts[shingles.owners])
    for hashes in full_shingles:
        hashes.sort()
    is_first = np.zeros(len(full_shingles.values), bool)
    is_first[run_offsets(full_shingles.owners, full_shingles.values)[:-1]] = True
    return full_shingles.where(is_first)


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool = False
) -> DataFrame:
    texts = docs.select("doc_id", "text", row_key())
    doc_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "row_key")
    with ScratchSpace(docs.sparkSession) as scratch:
        with ScratchSpace(docs.sparkSession) as screening_scratch:
            sketches = screening_scratch.save(_compute_sketches(texts, similarity))
            distinct_sets = screening_scratch.save(_deduplicate_sets(sketches, doc_key))
            doc_digests = scratch.save(sketches.drop("head"))
            sets = scratch.save(_flag_candidates(distinct_sets, similarity))
        candidates = sets.where("may_link")
        members = _assign_blocks(
            _order_shingles_by_frequency(texts, candidates, similarity, scratch),
            similarity,
        )
        links = _find_links(scratch.save(members), similarity, count_links, scratch)
        components = scratch.save(
            _find_connected_components(links, candidates, scratch)
        )
        n_links = zero_if_null("links") + col("copies") - 1
        assignments = sets.join(components, "set_id", "left").select(
            "digest",
            coalesce("leader", "first").alias("leader"),
            n_links.alias("n_links"),
        )
        joined = skew_join(
            doc_digests, assignments, ["digest"], "left", spread_by=["row_key"]
        )
        defaults = {
            "leader": coalesce("leader", doc_key),
            "n_links": zero_if_null("n_links"),
        }
        return materialize(joined.withColumns(defaults).drop("digest"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's size, ``digest`` and ``head`` (its hashes up to a global cutoff)."""
    head_fraction = _SCREENING_DEPTH * (100 - similarity.min_percent) / 100
    cutoff = np.uint64(min(int(max(head_fraction, 0.05) * 2**64), 2**64 - 1))

    def sketch_batch(batch: pa.Array) -> Columns:
        sets = shingle_sets(batch, similarity.shingle_words)
        return {
            "n_shingles": sets.lengths,
            "digest": [xxh3_128_digest(hashes) for hashes in sets],
            "head": _as_longs(sets.where(sets.values <= cutoff)),
        }

    schema = "n_shingles long, digest binary, head array<long>"
    return with_text_measures(texts, sketch_batch, schema).drop("text")


def _deduplicate_sets(sketches: DataFrame, doc_key: Column) -> DataFrame:
    return (
        sketches.where(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(doc_key).alias("first"),
            count("*").alias("copies"),
            any_value("head").alias("head"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )


def _flag_candidates(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``may_link``. A unique shingle has only one ``set_id``, avoiding a join on shingles."""
    unshared_counts = (
        sets.select("set_id", explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("sets"))
        .where(col("sets") == 1)
        .groupBy("set_id")
        .count()
    )
    joined = sets.drop("head").join(unshared_counts, "set_id", "left")
    return joined.withColumn(
        "may_link", zero_if_null("count") <= similarity.slack()
    ).drop("count")


def _order_shingles_by_frequency(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each candidate set's shared ``shingles``, rarest first, and its ``prefix`` length.

    Shingles are encoded as bundle ids. Those unique to one candidate sort first in every ordering,
    so they only shorten the prefix. A set's ``family`` is the set in which its shingles most often
    first appear.
    """

    def compute_shingles(batch: pa.Array) -> Columns:
        return {"shingles": _as_longs(shingle_sets(batch, similarity.shingle_words))}

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("first.row_key", "set_id")), "row_key"
    )
    unique_texts = candidate_texts.dropDuplicates(["set_id"])
    shingled = with_text_measures(
        unique_texts, compute_shingles, "shingles array<long>"
    )
    postings = scratch.save(
        shingled.select("set_id", explode("shingles").alias("shingle"))
    )
    frequency_bits = shiftleft(length(F.bin(count("*"))).cast("long"), BUNDLE_HASH_BITS)
    set_ids_hash = shiftrightunsigned(
        bit_xor(xxhash64("set_id")), 64 - BUNDLE_HASH_BITS
    )
    bundle = frequency_bits.bitwiseOR(set_ids_hash).alias("bundle")
    shared_shingles = scratch.save(
        postings.groupBy("shingle")
        .agg(count("*").alias("sets"), F.min("set_id").alias("earliest"), bundle)
        .where(col("sets") > 1)
        .drop("sets")
    )
    sorted_bundles = sort_array(collect_list("bundle"))
    n_unshared = col("n_shingles") - F.size("shingles")
    return scratch.save(
        skew_join(postings, shared_shingles, ["shingle"], spread_by=["set_id"])
        .repartition("set_id")
        .groupBy("set_id")
        .agg(sorted_bundles.alias("shingles"), mode("earliest").alias("family"))
        .join(candidates.select("set_id", "n_shingles", "copies"), "set_id")
        .withColumn("prefix", similarity.slack() + 1 - n_unshared)
        .where(col("prefix") > 0)
    )


def _assign_blocks(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``block``, plus the family's ``blocks`` count and ``centre`` (its longest-prefix set)."""
    parallelism = least(count("*") / _MIN_BLOCK_SETS, lit(get_shuffle_partitions(sets)))
    by_size = (
        count("*") / similarity.block_sets,
        F.sum("n_shingles") / similarity.block_shingles,
    )
    n_blocks = greatest(*by_size, parallelism)
    center = max_by("set_id", struct("prefix", "set_id"))
    members = with_group_aggregates(
        sets, ["family"], ["set_id"], blocks=ceil(n_blocks), centre=center
    )
    return members.withColumn(
        "block", _block_id(pmod(xxhash64("set_id"), "blocks") + 1)
    )


def _block_id(number: Column) -> Column:
    return xxhash64("family", number)


def _find_links(
    members: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``links`` count and local component ``root`` for each set and block pair."""

    def compare_blocks(guests: DataFrame) -> DataFrame:
        block_pair = {"low": least("block", "host"), "high": greatest("block", "host")}
        # Small partitions can be CPU-heavy here, so AQE must not coalesce them by size.
        partitioned = guests.withColumns(block_pair).repartition(
            get_shuffle_partitions(guests), *block_pair
        )
        link_fn = partial(_link_blocks, similarity)
        schema = "set_id long, root long, links long"
        return scratch.save(map_groups(partitioned, list(block_pair), link_fn, schema))

    if count_links:
        local_links = compare_blocks(members.withColumn("host", col("block")))
        grouped = members.withColumn("group", col("block"))
    else:
        is_center = col("set_id") == col("centre")
        centers = repeat_rows(members.where(is_center), "blocks")
        centers = centers.withColumn("block", _block_id(col("blocks")))
        local_links = compare_blocks(
            members.where(~is_center).union(centers).withColumn("host", col("block"))
        )
        connected = local_links.select(
            "set_id", col("root").alias("centre"), "root"
        ).distinct()
        group = when(isnull("root"), col("block")).otherwise(
            _block_id(lit(0).cast("long"))
        )
        grouped = members.join(connected, ["set_id", "centre"], "left").withColumn(
            "group", group
        )
    routes = visits(grouped, similarity.min_percent, similarity.orders, scratch)
    return local_links.union(compare_blocks(members.join(routes, "set_id")))


def _find_connected_components(
    links: DataFrame, candidates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each linked set's total ``links`` and its component's first document as ``leader``."""
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    edges = links.select(col("set_id").alias("src"), col("root").alias("dst"))
    components = connected_components(
        link_counts.select(col("set_id").alias("id")), edges
    )
    members = scratch.save(
        components.select(col("id").alias("set_id"), "component")
        .join(link_counts, "set_id")
        .join(candidates.select("set_id", "first"), "set_id")
    )
    with_leader = with_group_aggregates(
        members, ["component"], ["set_id"], leader=F.min("first")
    )
    return with_leader.select("set_id", "links", "leader")


def _link_blocks(similarity: SimilarityConfig, guests: pa.Table) -> Columns:
    # Sort the family center first so that it becomes the root of its component.
    guests = guests.take(
        pc.sort_indices(pc.not_equal(guests["set_id"], guests["centre"]))
    )
    ids, sizes, copies, prefix, block, host = (
        guests[name].to_numpy()
        for name in ("set_id", "n_shingles", "copies", "prefix", "block", "host")
    )
    sets = as_sets(guests["shingles"].combine_chunks())

    length_mask = 100 * sizes[:, None] >= similarity.min_percent * sizes
    pairs = np.argwhere(
        np.triu(length_mask & length_mask.T & (host[:, None] == block), 1)
    )
    in_prefix = sets.places < prefix[sets.owners]
    for order in range(similarity.orders):
        ordered = reorder_sets(sets, order) if order else sets
        pairs = pairs[_overlaps(ordered.where(in_prefix), pairs) > 0]
    overlap = _overlaps(expand_bundles(sets), pairs)
    pairs = pairs[
        100 * overlap >= similarity.min_percent * (sizes[pairs].sum(axis=1) - overlap)
    ]

    links = np.zeros(len(ids), np.int64)
    np.add.at(links, pairs.ravel(), copies[pairs[:, ::-1]].ravel())
    is_linked = links > 0
    roots = ids[_find_component_roots(len(ids), pairs)]
    return {
        "set_id": ids[is_linked],
        "root": roots[is_linked],
        "links": links[is_linked],
    }


def _overlaps(sets: Ragged, pairs: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of sets using bitmaps."""
    values, columns = np.unique(sets.values, return_inverse=True)
    bitmaps = np.zeros((len(sets), len(values) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (sets.owners, columns // 64), 1 << (columns % 64).view(np.uint64)
    )
    chunks = np.array_split(pairs, len(pairs) * bitmaps.shape[1] // _WORDS_PER_STEP + 1)
    shared = (bitmaps[chunk[:, 0]] & bitmaps[chunk[:, 1]] for chunk in chunks)
    return np.concatenate(
        [np.bitwise_count(bits).sum(axis=1, dtype=np.int64) for bits in shared]
    )


def _find_component_roots(n_nodes: int, pairs: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(unmerged := pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]):
        np.minimum.at(roots, unmerged.ravel(), roots[unmerged[:, ::-1]].ravel())
    return roots


def _as_longs(sets: Ragged) -> pa.ListArray:
    return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()
