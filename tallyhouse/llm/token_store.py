"""Store a corpus as compressed token ids, sorted by ``doc_id``.

A store is a directory of Parquet files, one per shard (a range of document ids). Each row holds one
``block`` compressed by ``range_coder``, plus the ids and lengths of its documents. Spark commits the
files, so an executor failure leaves no partial shard. Blocks are decoded independently.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer, normalizers

from tallyhouse.llm.bpe import ignores_whitespace
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.range_coder import CorruptBlockError, compress, decompress
from tallyhouse.llm.tasks import (
    ARROW_BATCH_BYTES_SETTING,
    Columns,
    map_batches,
    split_text_batches,
)
from tallyhouse.llm.words import WordCache
from tallyhouse.plans.hot_keys import join_small_lookup
from tallyhouse.session import settings

_BLOCKS_SCHEMA = "start_in_shard long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, id_bytes binary"
# Blocks are large and already compressed. Small row groups let multiple tasks read one shard.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Tokenizing is twice as fast when words are joined into one string with this separator.
_SEPARATOR = "\x00"
_WORDS_PER_CALL = 256

# Printable Latin and Cyrillic characters. None are combining characters, and their lowercase forms
# and character classes do not depend on context or on a library's Unicode version.
_SIMPLE_WORD = r"^[!-~\x{A1}-\x{17F}\x{400}-\x{45F}]+$"
# The steps before BPE merging, in tokenizer file format, that can be run on simple words in bulk.
_BULK_TOKENIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {"type": "Split", "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    eos_id: int,
    block_bytes: int = 10 << 20,
) -> None:
    """Tokenize each text without truncation, append ``eos_id``, and write a new store at ``path``.

    A block holds about ``block_bytes`` of text, or more if a single text is longer. A null or empty
    text is stored as just ``eos_id``. Null document ids sort first, rows with the same id are ordered
    by a hash of their text, and duplicate rows are preserved. Other columns are dropped.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def compress_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        start = 0
        for batch in split_text_batches(batches, block_bytes):
            tokens = _build_text_encoder(broadcast_definition.value)(batch["text"])
            ids = np.insert(tokens.values, tokens.offsets[1:], eos_id)
            yield {
                "start_in_shard": [start],
                "n_ids": [len(ids)],
                "doc_ids": [batch["doc_id"].to_pylist()],
                "lengths": [tokens.lengths + 1],
                "block": [compress(ids, vocab_size)],
            }
            start += len(ids)

    rows = docs.select("doc_id", "text", xxhash64("text").alias("tie"))
    sorted_rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    blocks = map_batches(sorted_rows, compress_shard, _BLOCKS_SCHEMA)
    shards = blocks.withColumn("shard", spark_partition_id())
    # A block cannot span Arrow batches, so each batch must be large enough for multiple blocks.
    with settings(
        docs.sparkSession,
        {ARROW_BATCH_BYTES_SETTING: str(max(64 << 20, 2 * block_bytes))},
    ):
        shards.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``id_bytes``.

    ``id_bytes`` holds the token ids as little-endian unsigned 32-bit integers, and ``start`` is the
    document's token offset in the store. The read fails if a block has a checksum mismatch.
    """
    blocks = spark.read.schema(f"{_BLOCKS_SCHEMA}, shard int").parquet(path)
    shards = (
        blocks.groupBy("shard")
        .agg(F.sum("n_ids").alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    offsets = pc.subtract(pc.cumulative_sum(shards["size"]), shards["size"])
    joined = join_small_lookup(
        blocks, shards.select(["shard"]).append_column("earlier", offsets), ["shard"]
    )
    start = (col("earlier") + col("start_in_shard")).alias("start")
    return map_batches(
        joined.select(start, "doc_ids", "lengths", "block"),
        _decode_blocks,
        _DOCUMENTS_SCHEMA,
    )


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns, strict=True):
            values = decompress(block.as_py()).astype("<i4", copy=False)
            ids = Ragged.of(values, lengths.values.to_numpy())
            if ids.offsets[-1] != len(values):
                raise CorruptBlockError(
                    "the lengths of the documents do not add up to their block"
                )
            yield {
                "doc_id": doc_ids.values,
                "start": start.as_py() + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "id_bytes": ids.to_binary(),
            }


@lru_cache(maxsize=1)
def _build_text_encoder(definition: str) -> Callable[[pa.Array], Ragged]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not ignores_whitespace(tokenizer):
        return lambda texts: _encode_each(tokenizer, texts.to_pylist())
    if splitter := _build_bulk_splitter(json.loads(definition)):
        return WordCache(partial(_encode_in_bulk, tokenizer, splitter)).encode_texts
    return WordCache(partial(_encode_words, tokenizer)).encode_texts


def _build_bulk_splitter(definition: dict) -> regex.Pattern | None:
    """Return a regex for pre-tokens and newlines, or None if the steps aren't ``_BULK_TOKENIZER_STEPS``."""
    stages = {"normalizer": "normalizers", "pre_tokenizer": "pretokenizers"}
    steps = [
        step
        for name, key in stages.items()
        for step in (definition[name] or {}).get(key, [])
    ]
    matches = (
        spec.items() <= step.items()
        for spec, step in zip(_BULK_TOKENIZER_STEPS, steps, strict=True)
    )
    if (
        len(steps) != len(_BULK_TOKENIZER_STEPS)
        or not all(matches)
        or "Regex" not in steps[-2]["pattern"]
    ):
        return None
    return regex.compile("\n|" + steps[-2]["pattern"]["Regex"])


def _encode_in_bulk(
    tokenizer: Tokenizer, splitter: regex.Pattern, words: list[str]
) -> Ragged:
    """Lowercase and pre-tokenize simple words in bulk, then apply BPE merges to each distinct piece.

    The tokenizer spends most of its time tracking offsets through those steps, and token ids do not
    need them. Other words, and any that may contain a special token, go through the full tokenizer.
    """
    word_array = pa.array(words, pa.large_string())
    is_simple = np.array(pc.match_substring_regex(word_array, _SIMPLE_WORD))
    for token in tokenizer.get_added_tokens_decoder().values():
        is_simple &= ~np.asarray(
            pc.match_substring(word_array, token.content, ignore_case=True)
        )
    lines = "\n".join([*np.asarray(word_array.filter(is_simple)), ""]).lower()
    pieces = pa.array(splitter.findall(lines), pa.large_string())
    is_word_end = np.asarray(pc.equal(pieces, "\n"))
    encoded = pieces.filter(~is_word_end).dictionary_encode()
    piece_ids = _merge_pieces(tokenizer, encoded.dictionary)
    ends = np.flatnonzero(is_word_end)
    simple_ids = piece_ids.take(encoded.indices.to_numpy()).joined(
        np.append(0, ends - np.arange(len(ends)))
    )
    fallback_ids = _encode_words(tokenizer, word_array.filter(~is_simple).to_pylist())
    return Ragged.concat([simple_ids, fallback_ids]).take(
        np.argsort(np.argsort(~is_simple, kind="stable"))
    )


def _merge_pieces(tokenizer: Tokenizer, pieces: pa.Array) -> Ragged:
    to_byte_level = normalizers.ByteLevel().normalize_str
    tokenize = tokenizer.model.tokenize
    ids, offsets = [], [0]
    for piece in to_byte_level(" ".join(np.asarray(pieces))).split(to_byte_level(" ")):
        ids += [token.id for token in tokenize(piece)]
        offsets.append(len(ids))
    return Ragged(np.array(ids, np.int32), np.array(offsets))


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> Ragged:
    # Encode one text per call so the library does not start threads that compete with Spark's.
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    return Ragged.from_lists([encoding.ids for (encoding,) in encodings])


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Ragged:
    """Encode words in chunks, falling back to one call per word if the separator is ambiguous."""
    chunks = (
        words[i : i + _WORDS_PER_CALL] for i in range(0, len(words), _WORDS_PER_CALL)
    )
    ids = _encode_each(
        tokenizer, [f" {_SEPARATOR} ".join([*chunk, ""]) for chunk in chunks]
    ).values
    separator_ids = _encode_each(tokenizer, [_SEPARATOR]).values
    ends = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(ends) != len(words):
        return _encode_each(tokenizer, words)
    return Ragged.of(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
