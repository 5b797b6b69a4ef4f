"""Tests that hash-based suffix sorting matches byte order and deduplication matches brute force."""

import random
import tracemalloc
from collections import defaultdict
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from zstandard import decompress

from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.suffix_dedup import _DuplicateSearch, remove_duplicate_substrings
from tallyhouse.llm.suffix_sort import HASH_BASES, sort_suffixes
from tallyhouse.llm.tasks import map_batches
from tallyhouse.plans import checkpoints
from tallyhouse.session import settings as session_settings
from tests.llm import brute_force
from tests.llm.samples import documents, replace_random_words, generate_text
from tests.support import collect_multiset


def assert_equals_brute_force(spark, docs, min_bytes=50, **options):
    partitioned_df = documents(spark, docs).repartitionByRange(3, "doc_id")
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in remove_duplicate_substrings(
            partitioned_df, min_bytes, **options
        ).collect()
    ]
    expected = brute_force.remove_duplicate_spans(docs, min_bytes)
    assert collect_multiset(actual) == collect_multiset(expected)
    return expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=12, max_size=90),
    st.integers(1, 9),
    st.data(),
)
def test_suffixes_are_sorted_stably_within_their_buckets(values, depth, data):
    count = len(values) - depth + 1
    split_index = data.draw(st.integers(0, count))
    buckets = Ragged.of(np.arange(count), [split_index, count - split_index])
    runs = {}
    for start in range(count):
        runs.setdefault(
            (start >= split_index, *values[start : start + depth]), []
        ).append(start)
    actual = sort_suffixes(np.array(values, np.uint8), buckets, depth)
    assert [run.tolist() for run in actual] == [runs[key] for key in sorted(runs)]


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1 the hash is the sum of the bytes, so "ba" and "ab" collide.
    data = np.frombuffer(b"baab", np.uint8)
    buckets = Ragged.from_lists([[0, 2]])
    with pytest.raises(RuntimeError, match="collided"):
        sort_suffixes(data, buckets, 2, bases=[1])
    assert sort_suffixes(data, buckets, 2, bases=[1, *HASH_BASES]).values.tolist() == [
        1,
        0,
    ]


@pytest.mark.parametrize(("hot_copies", "fanout"), [(2, 512), (4096, 512), (30, 3)])
def test_near_duplicates_and_boilerplate_across_shuffle_settings(
    spark, as_if_huge, hot_copies, fanout
):
    texts = [
        replace_random_words(generate_text(1, 200, "de"), n, n % 7) for n in range(40)
    ]
    texts += [
        f"{generate_text(n, 20)} {generate_text(2, 12)} {generate_text(n + 99, 9)}"
        for n in range(60)
    ]
    docs = list(zip(random.Random(0).sample(range(-50, 50), 100), texts, strict=True))
    assert_equals_brute_force(
        spark, docs, bucket_bytes=2_000, hot_copies=hot_copies, fanout=fanout
    )


@pytest.mark.parametrize("min_bytes", [8, 13])
def test_handles_frequent_ties_with_binary_alphabet(spark, min_bytes):
    rng = random.Random(min_bytes)
    docs = [
        (n // 2, "".join(rng.choices("a\0", k=rng.randint(0, 90)))) for n in range(120)
    ]
    assert_equals_brute_force(spark, docs, min_bytes, bucket_bytes=500, hot_copies=20)


def test_match_requires_50_bytes_within_one_earlier_document(spark):
    line = "".join(map(chr, range(33, 33 + 49)))
    texts = [f"{line}é", f"{line}!", f"{line}è", "x" * 30, "x" * 30, "x" * 60]
    result = assert_equals_brute_force(spark, list(enumerate(texts)))
    assert [spans for _, _, spans, _ in result] == [(), (), ((0, 50),), (), (), ()]


def test_handles_edge_case_rows(spark, odd_rows):
    assert_equals_brute_force(spark, odd_rows)


@pytest.mark.parametrize("fanout", [512, 3])
def test_single_occurrence_matches_hot_key_in_another_partition(spark, fanout):
    texts = [
        f"{generate_text(0, 30)} {n}" if n < 12 else generate_text(n, 30)
        for n in range(89)
    ] + [generate_text(0, 30)]
    docs = [(-n, text) for n, text in enumerate(texts)]
    result = assert_equals_brute_force(
        spark, docs, bucket_bytes=900, hot_copies=20, fanout=fanout
    )
    assert all(spans for _, _, spans, _ in result[:12])


def test_removes_intra_document_duplicates_regardless_of_first_occurrence_location(
    spark,
):
    line = generate_text(1, 30)
    pattern = "abcdefg" * 30_000
    texts = [
        f"{line[20:90]} {pattern[3:56]}",
        f"{line} and {line}{pattern} or {line}",
        line * 3,
    ]
    assert_equals_brute_force(
        spark, list(enumerate(texts)), bucket_bytes=20_000, fanout=4
    )


@pytest.mark.parametrize("fanout", [512, 4])
def test_passage_in_one_third_of_documents_does_not_skew_buckets(spark, fanout):
    texts = [
        generate_text(0, 20) if n % 3 == 0 else generate_text(n, 20)
        for n in range(9_000)
    ]
    search = _DuplicateSearch(
        50, sum(map(len, texts)), buckets=61, hot_copies=64, fanout=fanout
    )
    docs = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", "text")
        .repartition(24)
    )
    bucket_sizes = search.sighting_buckets.deliver(
        map_batches(docs, search.sightings, search.sighting_buckets.schema),
        lambda bucket: {"records": [sum(map(len, bucket.values()))]},
        "records long",
        search.without_hot,
    )
    record_counts = sorted(row.records for row in bucket_sizes.collect())
    assert len(record_counts) == 61 and record_counts[-1] < 1.5 * record_counts[30]


def test_merges_spans_from_all_passes(spark, as_if_huge):
    line = generate_text(1, 60)
    pattern = "abcdefg" * 40
    texts = [replace_random_words(line, n, n % 5) for n in range(20)] + [
        f"{line}{pattern}{line}",
        pattern,
        None,
    ]
    docs = [(n // 2, text) for n, text in enumerate(texts)] + [
        (None, line),
        (11, texts[20]),
    ] * 2
    assert_equals_brute_force(spark, docs, bucket_bytes=2_000, sweep_bytes=18_000)


def test_shuffle_size_stays_near_input_size_when_all_keys_are_duplicated(
    spark, monkeypatch
):
    docs = list(enumerate([generate_text(n, 4_000) for n in range(30)] * 2))
    input_size = sum(len(text) for _, text in docs)
    shuffle_sizes = []
    original_write = checkpoints.write_new
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for path in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def write_and_measure_shuffle(df, path):
        existing_files = get_shuffle_file_sizes()
        with session_settings(
            spark, dict.fromkeys(checkpoints._SHUFFLE_CLEANUP_CONF, "false")
        ):
            original_write(df, path)
        shuffle_sizes.append(
            sum(
                n
                for file, n in get_shuffle_file_sizes().items()
                if file not in existing_files
            )
        )

    monkeypatch.setattr(checkpoints, "write_new", write_and_measure_shuffle)
    monkeypatch.setattr(
        "tallyhouse.llm.suffix_dedup._MIN_SWEEP_BYTES", 1, raising=False
    )
    assert_equals_brute_force(spark, docs, bucket_bytes=input_size // 15, fanout=4)
    assert input_size / 4 < max(shuffle_sizes) < 2 * input_size


@pytest.mark.parametrize("size", [10**6, 10**10, 10**14])
def test_pass_count_accounts_for_extra_shuffles_on_larger_corpora(size):
    passes = _DuplicateSearch(50, size, size >> 21 | 1, 4096, 512).divided(
        10 * size, 2 * size
    )
    assert (
        10 * passes[0].piece_buckets.shuffles / len(passes) <= 2 and len(passes) <= 15
    )


def test_shuffle_rows_per_batch_are_bounded_regardless_of_bucket_count():
    batch = pa.record_batch({"doc_id": [1], "text": [generate_text(1, 50_000)]})
    (packed_batch,) = _DuplicateSearch(50, 10**14, 50_000_001, 4096, 512).sightings(
        iter([batch])
    )
    assert 100 < len(packed_batch["bucket"]) <= 512


def test_peak_memory_is_bounded_for_single_character_runs():
    search = _DuplicateSearch(50, 8 << 20, 1, 4096, 512)
    size = 4 << 20

    def unpack_single_bucket(buckets, packed_batches):
        buffers = defaultdict(bytes)
        for batch in packed_batches:
            for name in buckets.layouts:
                buffers[name] += b"".join(map(decompress, filter(None, batch[name])))
        return {
            name: np.frombuffer(buffers[name], dtype)
            for name, dtype in buckets.layouts.items()
        }

    columns = {
        "doc_id": [1, 2, 3],
        "text": ["a" * size, "a" * size, "ab" * 40],
        "text_hash": [0] * 3,
    }
    tracemalloc.start()
    occurrences = unpack_single_bucket(
        search.sighting_buckets, search.sightings(iter([pa.record_batch(columns)]))
    )
    key_lists = search.key_lists(
        unpack_single_bucket(search.shared_key_buckets, [search.shared(occurrences)])
    )
    candidate_batch = pa.record_batch(
        {name: values[:2] for name, values in columns.items()} | key_lists
    )
    segments = unpack_single_bucket(
        search.piece_buckets, search.pieces(iter([candidate_batch]))
    )
    result = search.spans(
        unpack_single_bucket(search.piece_buckets, [search.cuts(segments)])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result["doc_id"].tolist() == [2]
    assert result["spans"].to_pylist() == [[{"start": 0, "end": size}]]
    assert peak_bytes < 12 * 2 * size
