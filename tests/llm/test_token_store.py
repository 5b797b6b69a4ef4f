"""Round-trip tests for the range coder and the token store."""

import json
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, repeat
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import vocabulary_file
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    _OutputBuffer,
    compress,
    decompress,
)
from tallyhouse.llm.token_store import (
    _build_bulk_splitter,
    _build_text_encoder,
    read_tokens,
    write_tokens,
)
from tallyhouse.llm.words import WordCache
from tallyhouse.session import settings
from tests.llm.samples import documents, generate_text
from tests.support import collect_multiset

VOCAB_SIZE = 50_000
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("vocabulary", [1, 3, VOCAB_SIZE, MAX_VOCABULARY])
@pytest.mark.parametrize("count", [0, 1, 511, 512, 100_003])
def test_compression_round_trip(vocabulary, count):
    ids = np.random.default_rng(count).zipf(1.2, count) % vocabulary
    assert np.array_equal(decompress(compress(ids, vocabulary)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)

    def bits_per_id(ids):
        return 8 * len(compress(np.ravel(ids), VOCAB_SIZE)) / np.size(ids)

    random_ids = rng.integers(0, 256, 100_000)
    assert bits_per_id(random_ids) < 8.5
    # Each random 8-bit ID determines the next ID, or the one following a constant ID.
    assert bits_per_id(np.column_stack([random_ids, random_ids + 256])) < 5.2
    assert (
        bits_per_id(
            np.column_stack(
                [random_ids, np.full_like(random_ids, 999), random_ids + 256]
            )
        )
        < 4.2
    )


def test_carry_propagates_through_all_ones_words():
    output = _OutputBuffer(lanes=1, most_words=2)
    lane = np.array([0])
    for low in (7 << 32, 2**64 - 1):
        output.shift(lane, np.array([low], np.uint64))
    assert np.frombuffer(output.finish(np.array([5], np.uint64)), "<u4").tolist() == [
        8,
        0,
        0,
        5,
    ]


def test_checksums_detect_corruption():
    # Simulate corruption by flipping one bit.
    block = bytearray(compress(np.arange(2_000), VOCAB_SIZE))
    block[100] ^= 1
    with pytest.raises(CorruptBlockError, match="the block"):
        decompress(bytes(block))
    block[-4:] = crc32(block[:-4]).to_bytes(4, "little")
    with pytest.raises(CorruptBlockError, match="decoded ids"):
        decompress(bytes(block))


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="vocabulary"):
        compress(np.array([VOCAB_SIZE]), VOCAB_SIZE)


def test_word_cache_resets_when_full_and_encodes_correctly():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return Ragged.from_lists([list(word.encode()) for word in words])

    cache = WordCache(encode_words, max_bytes=100)
    for text in ["a bc a", "bc d", "e" * 30, "a e"]:
        ids = cache.encode_texts(pa.array([text]))
        assert ids.values.tolist() == list(text.replace(" ", "").encode())
    assert cache_misses == ["a", "bc", "d", "e" * 30, "a", "e"]


def test_bulk_encoding_matches_reference_tokenizer():
    tokenizer_json = vocabulary_file("word_bpe_49k.json").read_text(encoding="utf-8")
    assert _build_bulk_splitter(json.loads(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = np.random.default_rng(0)
    parts = [
        *map(chr, range(0x480)),
        *["'S", "'ll", "12", "<|endoftext|>", " ", "a"] * 40,
    ]
    random_texts = [
        "".join(parts[n] for n in row)
        for row in rng.integers(0, len(parts), (20_000, 4))
    ]
    for texts in (
        ["ΟΔΟΣ"],
        ["Plain."],
        [""],
        [f"A{p}b {p}{p}" for p in parts],
        random_texts,
    ):
        actual = [
            ids.tolist() for ids in _build_text_encoder(tokenizer_json)(pa.array(texts))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def assert_round_trip(spark, path, docs, vocab_name, **options):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(vocab_name)))
    with settings(spark, NO_COALESCE_CONF):
        write_tokens(
            documents(spark, docs), str(path), vocabulary_file(vocab_name), 1, **options
        )
    stored = read_tokens(spark, str(path)).orderBy("start").collect()
    encoded = (
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in docs
    )
    expected = [
        (doc_id, np.array([*ids, 1], "<u4").tobytes()) for doc_id, ids in encoded
    ]
    assert collect_multiset(
        [(row.doc_id, bytes(row.id_bytes)) for row in stored]
    ) == collect_multiset(expected)
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored]
    assert sort_keys == sorted(sort_keys)
    end_offsets = np.cumsum([row.n_tokens for row in stored])
    assert [row.start + row.n_tokens for row in stored] == end_offsets.tolist()
    return stored


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_stores_ids_in_order_in_independently_decodable_blocks(spark, tmp_path, name):
    docs = [(n * 37 % 101, generate_text(n)) for n in range(101)]
    stored = assert_round_trip(spark, tmp_path / "store", docs, name, block_bytes=3_000)
    files = sorted(tmp_path.glob("store/*.parquet"))
    blocks = [
        block for file in files for block in pq.read_table(file)["block"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1
    assert b"".join(map(decompress, blocks)) == b"".join(row.id_bytes for row in stored)


def test_edge_case_rows_round_trip(spark, tmp_path, odd_rows):
    assert_round_trip(spark, tmp_path / "store", odd_rows, "word_bpe_49k.json")


def test_small_session_batch_size_does_not_split_blocks(spark, tmp_path):
    docs = spark.range(100).select(lit(1).alias("doc_id"), repeat(lit(" "), 70_000))
    tokenizer_path = vocabulary_file("word_bpe_49k.json")
    write_tokens(
        docs.toDF("doc_id", "text"), str(tmp_path / "store"), tokenizer_path, 1
    )
    assert pq.read_table(tmp_path / "store")["n_ids"].to_pylist() == [100]
