"""Encode texts with both a byte-level tokenizer and a SentencePiece model.

In both tokenizers, a single space followed by a visible character is always a token boundary. Texts
are therefore pre-tokenized into words at those spaces, and each distinct word is encoded once per
tokenizer.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.ragged import Ragged, utf8_bytes
from tallyhouse.llm.words import WordCache, TokenizedTexts

_SPACE, _SPACE_MARK = ord(" "), "▁"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# A byte-level vocabulary maps these bytes to themselves, and the rest sequentially from U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_WORDS_PER_LANE = 32
_CACHE_BYTES = 32 << 20


class TokenizerPair:
    """A byte-level tokenizer (A) and a SentencePiece model (B), loaded from their file contents."""

    def __init__(self, tokenizer_json: bytes, sentencepiece_model: bytes) -> None:
        self._a = Tokenizer.from_buffer(tokenizer_json)
        self._a.encode_special_tokens = True
        self._a.no_padding()
        self._a.no_truncation()
        self._b = SentencePieceProcessor(model_proto=sentencepiece_model)
        self.spellings = _byte_level_vocab_bytes(self._a), _sentencepiece_vocab_bytes(
            self._b
        )
        self._cache = WordCache(self._encode_words, _CACHE_BYTES)

    def encode(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Encode texts with a prefix space. Return token ids by lane and each text's lane offsets.

        A lane is a chunk of consecutive words and holds the ids from both tokenizers, with those
        of B stored as bitwise complements; ``split_sides`` separates them. A word that does not
        round-trip exactly through both tokenizers produces no ids.
        """
        words = _words(texts)
        text_offsets = words.numbers.offsets
        lane_offsets = np.union1d(
            text_offsets, np.arange(0, text_offsets[-1], _WORDS_PER_LANE)
        )
        ids = self._cache.encode(
            TokenizedTexts(words.vocabulary, Ragged(words.numbers.values, lane_offsets))
        )
        return ids, np.searchsorted(lane_offsets, text_offsets)

    def _encode_words(self, words: list[str]) -> Ragged:
        encodings = self._a.encode_batch_fast(words, add_special_tokens=False)
        ids_a = Ragged.from_lists([encoding.ids for encoding in encodings])
        ids_b = Ragged.from_lists(
            self._b.encode([word[1:] for word in words], num_threads=1)
        )
        word_bytes = utf8_bytes(pa.array(words)).to_binary()
        is_lossless = np.ones(len(words), bool)
        for ids, vocab_bytes in zip((ids_a, ids_b), self.spellings, strict=True):
            decoded = vocab_bytes.take(ids.values).joined(ids.offsets).to_binary()
            is_lossless &= np.asarray(pc.equal(decoded, word_bytes))
        combined_ids = Ragged.grouped(
            np.append(ids_a.values, ~ids_b.values),
            np.append(ids_a.owners, ids_b.owners),
            len(ids_a),
        )
        return combined_ids.where(is_lossless[combined_ids.owners])


def split_sides(lanes: Ragged) -> tuple[Ragged, Ragged]:
    """Split each lane into the token ids of tokenizer A and those of tokenizer B."""
    is_a = lanes.values >= 0
    ids_a = lanes.where(is_a)
    return ids_a, Ragged(~lanes.values[~is_a], lanes.offsets - ids_a.offsets)


def _words(texts: pa.Array) -> TokenizedTexts:
    """Add a prefix space and split before each single space whose next byte cannot start whitespace."""
    prefixed = utf8_bytes(pc.binary_join_element_wise("", texts, " "))
    data = prefixed.values
    is_visible = np.arange(256) > _SPACE
    is_visible[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
    is_boundary = np.append(data == _SPACE, True)
    spaces = np.flatnonzero(is_boundary[:-1])
    is_boundary[spaces] = (data[spaces - 1] != _SPACE) & is_visible[
        data.take(spaces + 1, mode="clip")
    ]
    is_boundary[prefixed.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = Ragged(data, boundaries).to_binary().dictionary_encode()
    word_ids = Ragged(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, prefixed.offsets)
    )
    return TokenizedTexts(encoded.dictionary.view(pa.string()), word_ids)


def _byte_level_vocab_bytes(tokenizer: Tokenizer) -> Ragged:
    config = json.loads(tokenizer.to_str())
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        config["normalizer"]
        or not required.items() <= (config["pre_tokenizer"] or {}).items()
    ):
        raise ValueError(
            "tokenizer A must be byte-level, with the usual split and no normalizer"
        )
    unprintable = sorted(set(range(256)).difference(_PRINTABLE))
    codepoint_to_byte = dict(enumerate(unprintable, 0x100))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return _listed(
        [
            token.translate(codepoint_to_byte).encode("latin-1", "ignore")
            for token in tokens
        ]
    )


def _sentencepiece_vocab_bytes(model: SentencePieceProcessor) -> Ragged:
    pieces = model.id_to_piece(list(range(len(model))))
    if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces):
        raise ValueError("the pieces of tokenizer B must not reach across spaces")
    return _listed(
        [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ")
            )
            for token_id, piece in enumerate(pieces)
        ]
    )


def _listed(tokens: Sequence[bytes | str]) -> Ragged:
    return utf8_bytes(pa.array(tokens, pa.binary()))
