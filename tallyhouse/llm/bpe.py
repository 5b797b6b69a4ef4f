"""Byte-pair encoding (BPE) of documents to token IDs, and decoding back to text.

The vocabulary is loaded from a ``tokenizers`` JSON file, and results match that library's. Its
normalizer and pre-tokenizer split the text into words; ``merges`` then applies the BPE merge rules.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tallyhouse.llm.merges import Merges
from tallyhouse.llm.ragged import Ragged, utf8_bytes
from tallyhouse.llm.tasks import (
    BATCH_BYTES,
    Columns,
    ship_package,
    split_by_size,
    with_text_measures,
)
from tallyhouse.llm.words import WordCache

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
_TOKEN_IDS_SCHEMA = "n_tokens long, token_ids array<int>"


def encode(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Tokenize each full text, adding ``token_ids`` and the token count ``n_tokens``.

    No truncation, padding or special tokens are applied, but special tokens already in the text map
    to their IDs. Null and empty texts produce no IDs. Equal-rank merges are applied leftmost first.
    """
    broadcast_tokenizer = _broadcast_definition(docs, tokenizer_file)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = _get_text_encoder(broadcast_tokenizer.value)(texts)
        return {"n_tokens": ids.lengths, "token_ids": ids.to_lists()}

    return with_text_measures(docs, encode_batch, _TOKEN_IDS_SCHEMA)


def decode(df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    A null array decodes to an empty string, and null or unknown IDs are skipped.
    """
    ship_package(df.sparkSession)
    broadcast_tokenizer = _broadcast_definition(df, tokenizer_file)

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _get_decoder(broadcast_tokenizer.value)(ids)
                for ids in _iter_id_batches(id_lists)
            ]
        )

    return df.withColumn("decoded", decode_ids("token_ids"))


def round_trip(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Like ``encode``, but also decode, and add the digests ``ids_sha256`` and ``decoded_sha256``.

    IDs are hashed as little-endian unsigned 32-bit integers, and text as UTF-8. The decoded text
    is hashed within the task and is not returned.
    """
    broadcast_tokenizer = _broadcast_definition(docs, tokenizer_file)

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = _get_text_encoder(broadcast_tokenizer.value)(texts)
        decoded = utf8_bytes(_get_decoder(broadcast_tokenizer.value)(ids))
        return {
            "n_tokens": ids.lengths,
            "token_ids": ids.to_lists(),
            "ids_sha256": [
                sha256(token_ids.astype("<u4")).hexdigest() for token_ids in ids
            ],
            "decoded_sha256": [
                sha256(text_bytes).hexdigest() for text_bytes in decoded
            ],
        }

    return with_text_measures(
        docs,
        round_trip_batch,
        f"{_TOKEN_IDS_SCHEMA}, ids_sha256 string, decoded_sha256 string",
    )


def ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether encoding ignores whitespace between words, so IDs can be cached per word."""
    combined_ids, first_ids, second_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (" a \n\tb ", "a", "b")
    )
    return combined_ids == first_ids + second_ids


class _Encoder:
    def __init__(self, tokenizer: Tokenizer, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = Merges(rules, max(vocab.values()) + 1)
        alphabet = [token for token in vocab if len(token) == 1]
        # IDs by code point: row 0 is word-internal, row 1 word-final. Unknowns use the last column.
        self._symbols = np.full((2, ord(max(alphabet)) + 2), -1, np.int32)
        for char in alphabet:
            self._symbols[:, ord(char)] = vocab[char], vocab.get(char + suffix, -1)

        added_tokens = tokenizer.get_added_tokens_decoder()
        self._special_ids = Ragged.from_lists([[token_id] for token_id in added_tokens])
        self._specials = {
            token.content: index for index, token in enumerate(added_tokens.values())
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __call__(self, texts: list[str]) -> Ragged:
        word_index: dict[str, int] = {}
        parts = Ragged.from_lists(
            [self._number_parts(text, word_index) for text in texts]
        )
        tokens = Ragged.concat(
            [self._special_ids, self._merges.encode(self._spell(list(word_index)))]
        )
        return tokens.take(parts.values).joined(parts.offsets)

    def _number_parts(self, text: str, word_index: dict[str, int]) -> list[int]:
        """Dictionary-encode special tokens and words. Word indices follow the special tokens."""
        indices = []
        for part in self._special.split(text):
            if part in self._specials:
                indices.append(self._specials[part])
                continue
            for word, _ in self._split(self._normalize(part)):
                indices.append(
                    word_index.setdefault(word, len(self._specials) + len(word_index))
                )
        return indices

    def _spell(self, words: list[str]) -> Ragged:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = Ragged.of(self._symbols[0].take(code_points, mode="clip"), lengths)
        word_ends = symbols.offsets[1:] - 1
        symbols.values[word_ends] = self._symbols[1].take(
            code_points[word_ends], mode="clip"
        )
        if (symbols.values < 0).any():
            raise ValueError(
                "the vocabulary lacks a symbol; a byte-level one has them all"
            )
        return symbols


@lru_cache(maxsize=1)
def _get_text_encoder(definition: str) -> Callable[[pa.Array], Ragged]:
    tokenizer = Tokenizer.from_str(definition)
    encoder = _Encoder(tokenizer, json.loads(definition)["model"])
    if ignores_whitespace(tokenizer):
        return WordCache(encoder).encode_texts
    return lambda texts: encoder(texts.to_pylist())


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> Callable[[Ragged], pa.Array]:
    tokenizer = Tokenizer.from_str(definition)
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    decoder = tokenizer.decoder
    tokens = pa.array([*map(tokenizer.id_to_token, range(vocab_size)), None])
    is_known = np.asarray(tokens.is_valid())

    def decode_batch(ids: Ragged) -> pa.Array:
        ids = ids.where(is_known[np.clip(ids.values, -1, vocab_size)])
        token_lists = pa.ListArray.from_arrays(
            ids.to_lists().offsets, tokens.take(ids.values)
        )
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(decoder.decode, token_lists.to_pylist()), pa.string())

    return decode_batch


def _iter_id_batches(id_lists: pa.ListArray) -> Iterator[Ragged]:
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    for start, end in split_by_size(lengths, BATCH_BYTES // 4):
        yield Ragged.of(
            id_lists[start:end].flatten().fill_null(-1).to_numpy(), lengths[start:end]
        )


def _broadcast_definition(df: DataFrame, tokenizer_file: str | Path) -> Broadcast[str]:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_plain_bpe(json.loads(definition))
    return df.sparkSession.sparkContext.broadcast(definition)


def _require_plain_bpe(definition: dict) -> None:
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    token_options = _UNSUPPORTED_TOKEN_OPTIONS + ("normalized",) * bool(
        definition["normalizer"]
    )
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in token_options
        if any(token[option] for token in added_tokens)
    ]
    if "merges" not in model or not definition["pre_tokenizer"]:
        raise ValueError(
            "the tokenizer must split text into words and merge pairs within them"
        )
    if unsupported:
        raise ValueError(f"these tokenizer options are not supported: {unsupported}")
