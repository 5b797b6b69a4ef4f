"""Generate cross-block candidates for the Jaccard join from compact set sketches.

Each bundle in a set's prefix produces a small *posting*. A bundle's postings are compared in tiles
of bounded size, using filters with no false negatives:

- Prefix filter: the prefix bitmaps must share a bit under each additional ordering.
- Positional filter: the overlap cannot exceed either set's suffix length from that bundle on.
- Bitmap filter: each shingle in the symmetric difference flips at most one parity sketch bit.

A full set is shuffled only to the blocks that contain a candidate passing every filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.ragged import Ragged, run_offsets, utf8_bytes
from tallyhouse.llm.tasks import Columns, map_batches, map_sorted_batches, split_by_size
from tallyhouse.llm.words import mix64
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.checkpoints import ScratchSpace
from tallyhouse.plans.sizing import get_shuffle_partitions

# Number of low hash bits in a bundle id. The high bits hold log2 of the bundle's set count.
BUNDLE_HASH_BITS = 57

_PARITY_WORDS, _PREFIX_WORDS = 8, 2
_MIN_TILE, _MAX_TILE = 64, 2048
_PAIRS_PER_STEP = 1 << 16
_POSTING_SCHEMA = (
    "bundle long, set_id long, block long, group long, "
    "n_shingles long, shared long, rest long, sketch binary"
)


def visits(
    members: DataFrame, min_percent: int, orders: int, scratch: ScratchSpace
) -> DataFrame:
    """Map each ``set_id`` to the ``host`` blocks with candidate matches from another ``group``."""
    sets = members.select(
        "set_id", "block", "group", "n_shingles", "prefix", "shingles"
    )
    postings = scratch.save(
        map_batches(sets, partial(_generate_postings, orders), _POSTING_SCHEMA)
    )
    candidates = scratch.save(_apply_positional_filter(postings, min_percent))
    # Small partitions can be CPU-heavy here, so AQE must not coalesce them by size.
    tiles = _assign_tiles(candidates, scratch)
    n_partitions = get_shuffle_partitions(members)
    route_fn = partial(_generate_routes, min_percent)
    schema = "set_id long, host long"
    return map_sorted_batches(tiles, "tile", route_fn, schema, n_partitions).distinct()


def as_sets(bundle_ids: pa.ListArray) -> Ragged:
    """Convert Arrow lists of bundle ids to ragged sets, keeping the base (ascending) ordering."""
    return Ragged.of(
        bundle_ids.flatten().to_numpy().view(np.uint64),
        bundle_ids.value_lengths().to_numpy(),
    )


def reorder_sets(sets: Ragged, order: int) -> Ragged:
    """Re-sort each set by coarser frequency bucket, rarest first, then by a seeded hash."""
    hashes = mix64(sets.values + np.uint64(order)) >> 64 - BUNDLE_HASH_BITS
    sort_keys = sets.values >> BUNDLE_HASH_BITS + order << BUNDLE_HASH_BITS | hashes
    return Ragged(sets.values[np.lexsort([sort_keys, sets.owners])], sets.offsets)


def expand_bundles(sets: Ragged) -> Ragged:
    """Replace bundle ids with a distinct hash for each shingle in the bundle."""
    bundles = Ragged(sets.values, run_offsets(sets.owners, sets.values))
    return Ragged(
        mix64(mix64(sets.values) + bundles.places.view(np.uint64)), sets.offsets
    )


def _apply_positional_filter(postings: DataFrame, min_percent: int) -> DataFrame:
    """Keep postings whose suffix is long enough to match the smallest set in their bundle."""
    spans_groups = (F.min("group") < F.max("group")).alias("is_contested")
    bundles = postings.groupBy("bundle").agg(
        F.min("n_shingles").alias("smallest"), spans_groups
    )
    joined = skew_join(
        postings, bundles.where("is_contested"), ["bundle"], spread_by=["set_id"]
    )
    threshold = min_percent * (F.col("n_shingles") + F.col("smallest"))
    return joined.where((100 + min_percent) * F.col("rest") >= threshold).select(
        *postings.columns
    )


def _assign_tiles(postings: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Split each multi-group bundle into a grid of tiles and replicate its postings to them.

    Grid columns hold all of the bundle's sets. Rows hold the probe side (``is_seeker``): the sets
    outside its largest group. This avoids self-joining a large connected near-duplicate cluster.
    """
    largest_group = F.max(struct("count", "group"))
    multi_group_bundles = scratch.save(
        postings.groupBy("bundle", "group")
        .count()
        .groupBy("bundle")
        .agg(F.sum("count").alias("sets"), largest_group.alias("largest"))
        .where(F.col("sets") > F.col("largest.count"))
    )
    n_probes = F.col("sets") - F.col("largest.count")
    salt = xxhash64("set_id", "bundle")
    balanced_size = sqrt(n_probes / get_shuffle_partitions(postings) * F.col("sets"))
    tile_size = least(greatest(balanced_size, lit(_MIN_TILE)), lit(_MAX_TILE))
    n_rows = ceil(n_probes / tile_size)
    n_cols = ceil(F.col("sets") / tile_size)

    def make_tile(row: Column, col: Column, probe_side: bool) -> Column:
        tile_id = xxhash64("bundle", row, col)
        return struct(tile_id.alias("tile"), lit(probe_side).alias("seeks"))

    def indices(count: Column) -> Column:
        return sequence(lit(0), count - 1)

    col_tiles = transform(
        indices(n_rows), lambda row: make_tile(row, pmod(salt, n_cols), False)
    )
    row_tiles = transform(
        indices(n_cols), lambda col: make_tile(pmod(salt, n_rows), col, True)
    )
    is_probe = F.col("group") != F.col("largest.group")
    assignments = inline(
        when(is_probe, concat(col_tiles, row_tiles)).otherwise(col_tiles)
    )
    joined = skew_join(postings, multi_group_bundles, ["bundle"], spread_by=["set_id"])
    return joined.select(
        *postings.columns, is_probe.alias("is_seeker"), assignments
    ).drop("bundle")


def _generate_postings(
    orders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        sets = as_sets(batch["shingles"])
        in_prefix = sets.places < batch["prefix"].to_numpy()[sets.owners]
        sketches = [_build_bitmaps(expand_bundles(sets), _PARITY_WORDS, np.bitwise_xor)]
        for order in range(1, orders):
            prefixes = reorder_sets(sets, order).where(in_prefix)
            sketches.append(_build_bitmaps(prefixes, _PREFIX_WORDS, np.bitwise_or))
        words = np.hstack(sketches)
        packed = Ragged.of(
            words.ravel(), np.full(len(words), words.shape[1])
        ).to_binary()
        starts = run_offsets(sets.owners, sets.values)[:-1]
        starts = starts[in_prefix[starts]]
        set_indices = sets.owners[starts]
        passthrough_cols = ("set_id", "block", "group", "n_shingles")
        yield {name: batch[name].take(set_indices) for name in passthrough_cols} | {
            "bundle": sets.values[starts].view(np.int64),
            "shared": sets.lengths[set_indices],
            "rest": sets.offsets[set_indices + 1] - starts,
            "sketch": packed.take(set_indices),
        }


def _build_bitmaps(sets: Ragged, n_words: int, bitwise_op: np.ufunc) -> np.ndarray:
    """Build a bitmap of ``n_words`` 64-bit words per set, setting or flipping one bit per value."""
    bits = mix64(sets.values) >> 32 & 64 * n_words - 1
    bitmaps = np.zeros(len(sets) * n_words, np.uint64)
    bitwise_op.at(
        bitmaps, sets.owners * n_words + (bits // 64).view(np.int64), 1 << bits % 64
    )
    return bitmaps.reshape(-1, n_words)


def _generate_routes(min_percent: int, tiles: pa.RecordBatch) -> Iterator[Columns]:
    names = ("tile", "set_id", "block", "group", "n_shingles", "shared", "rest")
    tile, ids, block, group, sizes, n_shared, suffix_len = (
        tiles[name].to_numpy() for name in names
    )
    probe_side = np.asarray(tiles["seeks"])
    is_probe = np.asarray(tiles["is_seeker"])
    words = np.frombuffer(utf8_bytes(tiles["sketch"]).values, np.uint64).reshape(
        len(ids), -1
    )
    parity, prefixes = np.split(np.ascontiguousarray(words.T), [_PARITY_WORDS])

    def meets_threshold(
        overlap: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> np.ndarray:
        return (100 + min_percent) * overlap >= min_percent * (sizes[x] + sizes[y])

    def is_new_pair(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        is_canonical = ~is_probe[y] | (ids[x] < ids[y])
        return is_canonical & (group[x] != group[y]) & (block[x] != block[y])

    def check_position(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return meets_threshold(np.minimum(suffix_len[x], suffix_len[y]), x, y)

    def check_prefix(bitmaps: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.logical_or.reduce([word[x] & word[y] for word in bitmaps])

    def check_parity(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        hamming = np.sum(
            [np.bitwise_count(word[x] ^ word[y]) for word in parity], 0, np.int64
        )
        return meets_threshold((n_shared[x] + n_shared[y] - hamming) // 2, x, y)

    prefix_bitmaps = prefixes.reshape(-1, _PREFIX_WORDS, len(ids))
    filters = [
        check_position,
        is_new_pair,
        *(partial(check_prefix, bitmaps) for bitmaps in prefix_bitmaps),
        check_parity,
    ]
    probes = np.flatnonzero(probe_side)
    targets = np.flatnonzero(~probe_side)
    first, end = (
        np.searchsorted(tile[targets], tile[probes], side) for side in ("left", "right")
    )
    block_ids, block_indices = np.unique(block, return_inverse=True)
    set_ids, set_indices = np.unique(ids, return_inverse=True)
    routes = np.zeros(0, np.int64)
    for start, stop in split_by_size(end - first, _PAIRS_PER_STEP):
        candidates = Ragged.ranges(first[start:stop], (end - first)[start:stop])
        x, y = (
            np.repeat(probes[start:stop], candidates.lengths),
            targets[candidates.values],
        )
        for predicate in filters:
            passed = np.flatnonzero(predicate(x, y))
            x, y = x[passed], y[passed]
        packed_routes = (
            set_indices[np.append(x, y)] << 32 | block_indices[np.append(y, x)]
        )
        routes = np.sort(np.append(routes, packed_routes))
        routes = routes[run_offsets(routes)[:-1]]
    yield {"set_id": set_ids[routes >> 32], "host": block_ids[routes & 0xFFFFFFFF]}
